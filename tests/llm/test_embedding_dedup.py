"""Tests for HNSW-based embedding deduplication against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import spark_partition_id

from crashlake.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    cluster_embeddings,
)
from crashlake.llm.hnsw import NO_NODE, HnswGraph, build_graph, search
from tests.llm.support import with_clashing_columns
from tests.support import brute_force_components, collect_tuples


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_hnsw_search_finds_nearest_neighbours():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3000, 24)))
    queries = l2_normalize(rng.normal(size=(200, 24)))
    graph = build_graph(vectors)
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    recall = np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(nearest, search(graph, queries, 64))
        ]
    )
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20] and recall >= 0.95


@pytest.mark.parametrize("beam", [1, 5, 32, 100, 400])
def test_search_matches_reference_beam_search_including_ties(beam):
    rng = np.random.default_rng(0)
    vectors, queries = rng.integers(-2, 3, size=(2, 300, 6)).astype(np.float32)
    neighbours = np.stack([rng.choice(300, 8, replace=False) for _ in vectors])
    neighbours[::3, 5:] = NO_NODE

    def reference_search(query):
        nodes, seen, expanded, similarities = [0], {0, NO_NODE}, set(), vectors @ query
        while pending := [node for node in nodes if node not in expanded]:
            expanded.add(pending[0])
            new_nodes = [node for node in neighbours[pending[0]] if node not in seen]
            seen.update(new_nodes)
            nodes = sorted(nodes + new_nodes, key=lambda node: -similarities[node])[
                :beam
            ]
        return nodes + [NO_NODE] * (beam - len(nodes))

    assert search(
        HnswGraph(vectors, [neighbours]), queries[:40], beam
    ).tolist() == list(map(reference_search, queries[:40]))


def test_search_sort_cost_scales_linearly_with_beam_width(monkeypatch):
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(2000, 24)))
    graph, argsort = build_graph(vectors), np.argsort

    def count_sorted_elements(beam):
        sizes = []
        monkeypatch.setattr(
            np,
            "argsort",
            lambda values, **kwargs: sizes.append(values.size)
            or argsort(values, **kwargs),
        )
        search(graph, vectors[:20], beam)
        return sum(sizes)

    assert count_sorted_elements(512) / count_sorted_elements(64) == pytest.approx(
        512 / 64, rel=0.25
    )


def test_tuning_widens_beam_for_low_recall_graph():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(1000, 24)))
    graph = build_graph(vectors)
    assert (
        tune_beam_width(graph, vectors, vectors, 0.98, 0.99).beam == INITIAL_BEAM_WIDTH
    )
    graph.layers[0][:, 4:] = NO_NODE
    result = tune_beam_width(graph, vectors, vectors, 0.98, 0.99)
    assert result.beam > INITIAL_BEAM_WIDTH and result.recall >= 0.99


@pytest.mark.parametrize("shard_vectors", [10_000, 150])
def test_link_counts_and_clusters_match_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 32))
    angles = 0.15 * np.arange(12)
    perturbed = (
        base[:150] + rng.normal(size=(150, 32)) * np.linspace(0.02, 0.3, 150)[:, None]
    )
    dense_cluster = base[0] + 0.12 * rng.normal(size=(300, 32))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = np.vstack(
        [base, perturbed, dense_cluster, chain, [base[1]] * 40, [7 * base[2]]]
    )
    labels = (np.arange(len(vectors)) % 7 == 3).astype(int)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    clusters = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    embeddings = make_embeddings(spark, zip(range(len(vectors)), vectors, labels))
    actual = sorted(
        collect_tuples(cluster_embeddings(embeddings, shard_vectors=shard_vectors))
    )
    assert [row[:4] for row in actual] == [
        (
            node,
            adjacency[node].sum() - 1,
            min(clusters[node]),
            node == min(clusters[node]),
        )
        for node in range(len(vectors))
    ]
    assert min(row[4] for row in actual) >= 0.99


def test_each_shard_and_search_gets_its_own_partition(wide_spark, monkeypatch):
    original_apply = GroupedData.applyInPandas
    groups_per_task = []

    def spy_apply(grouped, func, schema):
        groups_per_task.append(
            Counter(collect_tuples(grouped.count().select(spark_partition_id())))
        )
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", spy_apply)
    labels = [0] * 120 + list(range(1, 41)) * 10
    vectors = np.random.default_rng(0).normal(size=(len(labels), 32))
    clustered = cluster_embeddings(
        make_embeddings(wide_spark, zip(range(len(labels)), vectors, labels)),
        shard_vectors=20,
    )
    assert clustered.where("kept AND n_links = 0").count() == len(labels)
    assert [list(counts.values()) for counts in groups_per_task] == [
        [1] * (6 + 40),
        [1] * (21 + 40),
    ]


def test_rare_labels_keep_links_under_label_skew(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 32))
    rows = [(vec_id, vector, -1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (1000 * scale + label, scale * vectors[label], label)
        for label in range(30)
        for scale in (1, 2)
    ]
    actual = cluster_embeddings(make_embeddings(spark, rows), shard_vectors=250).select(
        "vec_id", "n_links", "component_id"
    )
    expected = [
        (vec_id, 0, vec_id) if label < 0 else (vec_id, 1, 1000 + label)
        for vec_id, _, label in rows
    ]
    assert sorted(collect_tuples(actual)) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (1, None, 1), (2, [1.0], None)]])
def test_input_without_valid_rows_yields_singleton_clusters(any_spark, rows):
    expected = sorted({(vec_id, 0, vec_id, True, None) for vec_id, *_ in rows})
    assert (
        sorted(collect_tuples(cluster_embeddings(make_embeddings(any_spark, rows))))
        == expected
    )


def test_invalid_rows_are_not_linked(any_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    singletons = {(vec_id, 0, vec_id, True) for vec_id, *_ in rows}
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    actual = collect_tuples(
        cluster_embeddings(
            with_clashing_columns(make_embeddings(any_spark, rows))
        ).drop("audited_recall")
    )
    assert len(actual) == len(set(actual))
    assert set(actual) == singletons | {
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    }


def test_tuning_measures_nearest_neighbour_recall_excluding_self_matches(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1000, 24)))
    held_out = l2_normalize(rng.normal(size=(150, 24)))
    graph = build_graph(vectors)
    graph.layers[0][:, 4:] = NO_NODE
    nearest = (held_out @ vectors.T).argmax(axis=1, keepdims=True)
    recall = (search(graph, held_out, INITIAL_BEAM_WIDTH) == nearest).any(axis=1).mean()
    assert recall < 0.99 and tune_beam_width(
        graph, vectors, held_out, 0.98, 0
    ).recall == pytest.approx(recall)
    assert (
        tune_beam_width(graph, vectors, held_out, 0.98, 0.99).beam > INITIAL_BEAM_WIDTH
    )

    def return_self_matches(graph, queries, beam):
        return (queries @ vectors.T).argmax(axis=1, keepdims=True)

    monkeypatch.setattr("crashlake.llm.embedding_dedup.search", return_self_matches)
    assert tune_beam_width(graph, vectors, vectors, 0.98, 0).recall == 0
