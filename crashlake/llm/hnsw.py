"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard of unit vectors.

Search is vectorized across queries, one step per array operation, and insertion is batched the same way.
Nodes are numbered in random order, so the lowest ids can form the upper layers, with node 0 as the entry point.
"""

from typing import NamedTuple

import numpy as np

# Neighbours selected per inserted node. With reverse edges, a node keeps up to twice as many.
DEGREE = 12
EF_CONSTRUCTION = 40
MAX_BATCH = 512

NO_NODE = -1

# Approximate number of beam sorts per search. The number of steps is roughly the beam width.
_SORTS_PER_SEARCH = 16


class HnswGraph(NamedTuple):
    vectors: np.ndarray
    layers: list[
        np.ndarray
    ]  # adjacency lists indexed by node id and padded with NO_NODE, bottom layer first


def build_graph(vectors: np.ndarray) -> HnswGraph:
    """Build an HNSW graph from one or more unit vectors, which must be in random order."""
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * DEGREE:
        layer_sizes.append(layer_sizes[-1] // DEGREE)
    graph = HnswGraph(
        vectors.astype(np.float32),
        [np.full((size, 2 * DEGREE), NO_NODE, np.int32) for size in layer_sizes],
    )
    n_inserted = 1
    while n_inserted < len(vectors):
        batch = np.arange(
            n_inserted,
            min(len(vectors), n_inserted + min(MAX_BATCH, 1 + n_inserted // 2)),
        )
        _insert_batch(graph, batch)
        n_inserted += len(batch)
    return graph


def search(graph: HnswGraph, queries: np.ndarray, beam_width: int) -> np.ndarray:
    """Return ``beam_width`` approximate nearest neighbours per query, unordered and padded with ``NO_NODE``."""
    queries, nearest = queries.astype(np.float32), np.zeros((len(queries), 1), np.int32)
    for level in reversed(range(len(graph.layers))):
        nearest = _search_layer(
            graph.vectors,
            graph.layers[level],
            queries,
            nearest,
            1 if level else beam_width,
        )
    return nearest


def cosine_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to each of its ``nodes``, or ``-inf`` for ``NO_NODE``."""
    return np.where(
        nodes == NO_NODE,
        -np.inf,
        (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
    )


def _search_layer(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run beam search on one layer, expanding each query's best unexpanded node until its beam has none left.

    Newly visited nodes are buffered after the beam and merged into it every few steps, less often for wider beams.
    Sorting at every step would find the same nodes, at a cost quadratic in the beam width.
    """
    nearest = np.pad(
        entry_points,
        ((0, 0), (0, beam_width - entry_points.shape[1])),
        constant_values=NO_NODE,
    )
    degree = neighbours.shape[1]
    padding = (0, 0), (0, degree * (1 + beam_width // _SORTS_PER_SEARCH))
    nodes = np.pad(nearest, padding, constant_values=NO_NODE)
    cosines = np.pad(
        cosine_similarities(vectors, queries, nearest), padding, constant_values=-np.inf
    )
    # Cosine similarities of unexpanded nodes; -inf for all others.
    pending = cosines.copy()
    active, n_steps = np.arange(len(queries)), 0
    # The extra column lets NO_NODE (-1) be used as an index.
    visited = np.zeros((len(queries), len(neighbours) + 1), bool)
    visited[active[:, None], entry_points] = True
    while len(active):
        for offset in range(beam_width, nodes.shape[1], degree):
            rows, best = _best_in_beam(
                cosines[:, :offset], pending[:, :offset], beam_width, n_steps
            )
            pending[rows, best] = -np.inf
            query_ids = active[rows]
            candidates = neighbours[nodes[rows, best]]
            slots = slice(offset, offset + degree)
            candidates = np.where(
                visited[query_ids[:, None], candidates], NO_NODE, candidates
            )
            visited[query_ids[:, None], candidates] = True
            nodes[rows, slots] = candidates
            cosines[rows, slots] = pending[rows, slots] = cosine_similarities(
                vectors, queries[query_ids], candidates
            )
            n_steps += 1
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-cosines, axis=1, kind="stable")[:, :beam_width],
        )
        nodes[:, :beam_width], cosines[:, :beam_width], pending[:, :beam_width] = (
            nodes[top_k],
            cosines[top_k],
            pending[top_k],
        )
        cosines[:, beam_width:] = pending[:, beam_width:] = -np.inf
        if (done := np.isneginf(pending.max(axis=1))).any():
            nearest[active[done]] = nodes[done, :beam_width]
            active = active[~done]
            nodes = nodes[~done]
            cosines = cosines[~done]
            pending = pending[~done]
    return nearest


def _best_in_beam(
    cosines: np.ndarray, pending: np.ndarray, beam_width: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column of each best pending node that is within its beam. Ties go to the lower column."""
    best = pending.argmax(axis=1)
    best_cosine = pending[np.arange(len(best)), best]
    in_beam = best_cosine > -np.inf
    # Only expanded nodes can outrank the best pending node, and each step expands at most one.
    if n_steps >= beam_width:
        in_beam &= ((cosines >= best_cosine[:, None]) & (pending == -np.inf)).sum(
            axis=1
        ) < beam_width
    return np.flatnonzero(in_beam), best[in_beam]


def _insert_batch(graph: HnswGraph, batch: np.ndarray) -> None:
    vectors = graph.vectors
    nearest = np.zeros((len(batch), 1), np.int32)
    for neighbours in reversed(graph.layers):
        new_nodes = batch[batch < len(neighbours)]
        nearest = _search_layer(
            vectors,
            neighbours,
            vectors[batch],
            nearest,
            EF_CONSTRUCTION if len(new_nodes) else 1,
        )
        if len(new_nodes):
            # Nodes in this batch are not reachable through the graph yet, so compare them directly.
            peers = new_nodes[
                np.argsort(-(vectors[new_nodes] @ vectors[new_nodes].T), axis=1)[
                    :, : DEGREE + 1
                ]
            ]
            candidates = np.hstack(
                [
                    nearest[: len(new_nodes)],
                    np.where(peers == new_nodes[:, None], NO_NODE, peers),
                ]
            )
            neighbours[new_nodes, :DEGREE] = _select_diverse_neighbours(
                vectors, new_nodes, candidates
            )[:, :DEGREE]
            _add_reverse_edges(vectors, neighbours, new_nodes)


def _add_reverse_edges(
    vectors: np.ndarray, neighbours: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Add edges back to ``new_nodes`` from their selected neighbours, pruning adjacency lists that overflow."""
    sources = np.repeat(new_nodes, DEGREE)
    targets = neighbours[new_nodes, :DEGREE].ravel()
    is_new_edge = (targets != NO_NODE) & (neighbours[targets] != sources[:, None]).all(
        axis=1
    )
    sources = sources[is_new_edge]
    targets = targets[is_new_edge]
    order = np.lexsort((-(vectors[sources] * vectors[targets]).sum(axis=1), targets))
    nodes, group_starts, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    ranks = np.arange(len(order)) - group_starts[rows]
    in_top_k = ranks < DEGREE
    incoming = np.full((len(nodes), DEGREE), NO_NODE)
    incoming[rows[in_top_k], ranks[in_top_k]] = sources[order][in_top_k]

    merged = -np.sort(-np.hstack([neighbours[nodes], incoming]), axis=1)
    needs_pruning = merged[:, 2 * DEGREE] != NO_NODE
    merged[needs_pruning] = _select_diverse_neighbours(
        vectors, nodes[needs_pruning], merged[needs_pruning]
    )
    neighbours[nodes] = merged[:, : 2 * DEGREE]


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Rank candidates by similarity, moving those closer to a selected neighbour than to the node to the end.

    This heuristic preserves the edges that lead out of a dense cluster.
    """
    rows = np.arange(len(nodes))[:, None]
    cosines = cosine_similarities(vectors, vectors[nodes], candidates)
    order = np.argsort(-cosines, axis=1, kind="stable")
    candidates = candidates[rows, order]
    cosines = cosines[rows, order]
    pairwise_cosines = vectors[candidates] @ vectors[candidates].mT
    pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1] - 1):
        remaining = slice(rank + 1, None)
        pruned[:, remaining] |= ~pruned[:, rank, None] & (
            pairwise_cosines[:, rank, remaining] >= cosines[:, remaining]
        )
    return candidates[rows, np.argsort(pruned, axis=1, kind="stable")]
