"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are counted and deduplicated before searching. Each label's distinct vectors are hash-partitioned
into shards of bounded size, and each shard's graph is built once. Every shard queries its own graph and those
of earlier shards with the same label, covering each pair once. A task loads two shards and returns counts and
one edge per vector instead of all pairs. The number of searches is quadratic in a label's shard count.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from crashlake.llm.clusters import union_components, with_component_leader
from crashlake.llm.hnsw import (
    MAX_BATCH,
    HnswGraph,
    build_graph,
    search,
    cosine_similarities,
)
from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin, pin_with_count

MIN_COSINE = 0.98
VECTORS_PER_SHARD = 8_192

INITIAL_BEAM_WIDTH = 32
MAX_BEAM_WIDTH = 512
MIN_RECALL = 0.99
RECALL_SAMPLE_SIZE = 200

_GROUP_KEY = ["label", "n_dimensions"]
_BATCH_FLOATS = 1 << 21
_ROUNDING_TOLERANCE = 1e-12

# A label with less than this fraction of one task's vectors is too small to cause a straggler.
_SMALL_LABEL_SHARE = 0.05


class BeamTuningResult(NamedTuple):
    beam: int
    recall: float


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    shard_vectors: int = VECTORS_PER_SHARD,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) within each label by cosine similarity >= ``min_cosine``.

    Returns one row per ID with ``n_links`` (number of direct neighbours), ``component_id`` (smallest ID in its
    connected component), ``kept`` (whether it has that ID) and ``audited_recall`` (lowest recall against brute
    force across its searches). The beam width is increased until recall reaches ``min_recall``. Every match is
    verified in double precision, and the threshold is inclusive.

    A row has no matches if its ID or label is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite value. Vectors with different dimensions never match. Rows are deduplicated by ID, choosing
    among the valid ones by hash. Other columns are not read.
    """
    is_finite = forall("embedding", lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    vector_hash = when(
        is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256))
    ).alias("value")
    vectors = embeddings.select(
        "vec_id",
        vector_hash,
        "label",
        size("embedding").alias("n_dimensions"),
        "embedding",
    )
    deduplicated = vectors.groupBy("vec_id").agg(
        F.max(struct("value", *_GROUP_KEY)).alias("chosen")
    )
    hashes_by_id = pin(deduplicated.select("vec_id", "chosen.*"))
    hash_groups = hashes_by_id.where(isnotnull("value")).groupBy("value", *_GROUP_KEY)
    min_id = F.min("vec_id").cast("bigint").alias("id")
    distinct_vectors, n_distinct = pin_with_count(
        hash_groups.agg(min_id, count("*").alias("n_copies"))
    )

    shard_plan = pin(_plan_shards(distinct_vectors, n_distinct, shard_vectors))
    matches = pin(
        _search_all_shards(
            _build_shard_graphs(distinct_vectors, vectors, shard_plan),
            min_cosine,
            min_recall,
        )
    )
    totals = matches.groupBy("id").agg(
        F.sum("n_partners").alias("n_partners"), F.min("recall").alias("audited_recall")
    )
    vector_stats = distinct_vectors.select("value", "id", "n_copies").join(totals, "id")
    clusters = pin(
        with_component_leader(
            vector_stats,
            "id",
            matches.select(col("id").alias("a"), col("root").alias("b")),
            "id",
        )
    )
    component_id = coalesce("leader", "vec_id")
    return skew_aware_join(
        hashes_by_id.select("vec_id", "value"),
        (clusters, ["value"]),
        spread_by="vec_id",
        how="left",
    ).select(
        "vec_id",
        zeroifnull(col("n_partners") + col("n_copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "audited_recall",
    )


def _plan_shards(
    distinct_vectors: DataFrame, n_distinct: int, shard_vectors: int
) -> DataFrame:
    """Compute ``n_shards`` and the starting indices ``first_shard`` and ``first_search`` for each label.

    Indices are assigned consecutively across labels, largest first. Small labels start at their hash instead,
    so the number of labels sorted in one window partition is bounded in proportion to the task count.
    """
    n_shards = ceil(col("count") / shard_vectors)
    is_small_label = col(
        "count"
    ) < _SMALL_LABEL_SHARE * n_distinct / _get_shuffle_partitions(distinct_vectors)
    base_offset = when(is_small_label, F.hash(*_GROUP_KEY)).otherwise(0)
    preceding_window = (
        Window.partitionBy(base_offset)
        .orderBy(desc("count"), *_GROUP_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_start_index(n_per_label: Column) -> Column:
        return base_offset + zeroifnull(F.sum(n_per_label).over(preceding_window))

    return (
        distinct_vectors.groupBy(_GROUP_KEY)
        .count()
        .select(
            *_GROUP_KEY,
            n_shards.cast("int").alias("n_shards"),
            get_start_index(n_shards).alias("first_shard"),
            get_start_index(_count_shard_pairs(n_shards)).alias("first_search"),
        )
    )


def _count_shard_pairs(n_shards: Column) -> Column:
    """Count the searches needed for ``n_shards``: one per unordered pair of shards, including self-pairs."""
    return (n_shards.cast("bigint") * (n_shards + 1) / 2).cast("bigint")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_shard_graphs(
    distinct_vectors: DataFrame, vectors: DataFrame, shard_plan: DataFrame
) -> DataFrame:
    """Build an HNSW graph per shard, returning one row per node with its embedding and per-layer neighbours."""
    sharded = skew_aware_join(
        distinct_vectors, (shard_plan, _GROUP_KEY), spread_by="id"
    ).withColumn("shard", pmod(F.hash("id"), "n_shards"))
    embeddings_by_hash = vectors.groupBy("value").agg(
        any_value("embedding").alias("embedding")
    )
    sharded = sharded.join(embeddings_by_hash, "value").drop("value")

    def index_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = (
            shard.drop(columns="task").sort_values("id").sample(frac=1, random_state=0)
        )
        layers = build_graph(_normalize_embeddings(shard)).layers
        neighbours = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(shard))
        ]
        return shard.assign(node=range(len(shard)), neighbours=neighbours)

    nodes = sharded.withColumns(
        {"node": lit(0), "neighbours": lit(None).cast("array<array<int>>")}
    )
    shards = _group_round_robin(
        sharded, [*_GROUP_KEY, "shard"], col("first_shard") + col("shard")
    )
    return shards.applyInPandas(index_shard, nodes.schema.toNullable())


def _normalize_embeddings(pdf: pd.DataFrame) -> np.ndarray:
    """L2-normalize the embeddings in double precision, scaling them first to avoid overflow when squaring."""
    scaled = np.stack(pdf["embedding"], dtype=np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_round_robin(
    df: DataFrame, keys: list[str], group_index: Column
) -> GroupedData:
    """Distribute small but compute-heavy groups across tasks round-robin by ``group_index``.

    Adaptive query execution would coalesce them into a few tasks based on size, and hash partitioning would
    give some tasks several groups while leaving others idle.
    """
    n_tasks = _get_shuffle_partitions(df)
    with_task_id = df.withColumn("task", pmod(group_index, lit(n_tasks)).cast("int"))
    return with_task_id.repartitionById(n_tasks, "task").groupBy("task", *keys)


def _search_all_shards(
    graphs: DataFrame, min_cosine: float, min_recall: float
) -> DataFrame:
    """Search all shard pairs, returning each vector's match count, local component ``root`` and recall per pair."""
    replicated = graphs.withColumn(
        "other", explode(sequence(lit(0), col("n_shards") - 1))
    )
    replicated = replicated.withColumns(
        {"searched": least("shard", "other"), "asking": greatest("shard", "other")}
    )

    def search_pair(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        *_, target_shard, query_shard = key
        nodes, queries = (
            pdf[pdf["shard"] == shard].sort_values("node")
            for shard in (target_shard, query_shard)
        )
        return _search_shard(
            nodes, queries, target_shard == query_shard, min_cosine, min_recall
        )

    pair_index = (
        col("first_search") + _count_shard_pairs(col("asking")) + col("searched")
    )
    shard_pairs = _group_round_robin(
        replicated, [*_GROUP_KEY, "searched", "asking"], pair_index
    )
    return shard_pairs.applyInPandas(
        search_pair, "id bigint, root bigint, n_partners bigint, recall double"
    )


def _search_shard(
    nodes: pd.DataFrame,
    queries: pd.DataFrame,
    is_same_shard: bool,
    min_cosine: float,
    min_recall: float,
) -> pd.DataFrame:
    unit_vectors = _normalize_embeddings(nodes)
    query_vectors = _normalize_embeddings(queries)
    neighbours = list(nodes["neighbours"])
    layers = [
        np.stack([node[level] for node in neighbours if level < len(node)])
        for level in range(len(neighbours[0]))
    ]
    graph = HnswGraph(unit_vectors.astype(np.float32), layers)
    tuning = tune_beam_width(graph, unit_vectors, query_vectors, min_cosine, min_recall)
    match_mask = find_matches(
        graph, unit_vectors, query_vectors, min_cosine, tuning.beam
    )
    if is_same_shard:
        match_mask = np.triu(match_mask | match_mask.T, 1)

    all_nodes = nodes if is_same_shard else pd.concat([nodes, queries])
    ids = all_nodes["id"].to_numpy()
    n_copies = all_nodes["n_copies"].to_numpy()
    query_offset = len(all_nodes) - len(queries)
    roots = np.arange(len(all_nodes))
    n_matches = np.zeros(len(all_nodes), np.int64)
    for start in range(0, len(queries), MAX_BATCH):
        left, right = np.nonzero(match_mask[start : start + MAX_BATCH])
        left = left + query_offset + start
        np.add.at(n_matches, left, n_copies[right])
        np.add.at(n_matches, right, n_copies[left])
        union_components(roots, left, right)
    is_query = np.arange(len(all_nodes)) >= query_offset
    result = {
        "id": ids,
        "root": ids[roots],
        "n_partners": n_matches,
        "recall": np.where(is_query, tuning.recall, 1.0),
    }
    return pd.DataFrame(result)[is_query | (n_matches > 0)]


def tune_beam_width(
    graph: HnswGraph,
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    min_recall: float,
) -> BeamTuningResult:
    """Double the beam width until mean recall against brute force reaches ``min_recall`` on sampled ``queries``.

    A query with no true match must find its nearest neighbour, so recall is measured even when duplicates are
    too rare to appear in the sample. Self-matches are excluded when the queries are the shard's own ``unit_vectors``.
    """
    sample_indices = np.arange(0, len(queries), 1 + len(queries) // RECALL_SAMPLE_SIZE)
    similarities = queries[sample_indices] @ unit_vectors.T
    if np.array_equal(queries, unit_vectors):
        similarities[np.arange(len(sample_indices)), sample_indices] = -np.inf
    has_neighbour = np.isfinite(similarities).any(axis=1)
    sample_queries = queries[sample_indices[has_neighbour]]
    similarities = similarities[has_neighbour]
    thresholds = np.minimum(
        min_cosine, similarities.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
    )
    ground_truth = similarities >= thresholds
    beam_width = INITIAL_BEAM_WIDTH
    while True:
        query_recalls = (
            find_matches(graph, unit_vectors, sample_queries, thresholds, beam_width)
            & ground_truth
        ).sum(axis=1) / ground_truth.sum(axis=1)
        recall = float(query_recalls.mean()) if len(query_recalls) else 1.0
        if recall >= min_recall or beam_width > MAX_BEAM_WIDTH:
            return BeamTuningResult(beam_width, recall)
        beam_width *= 2


def find_matches(
    graph: HnswGraph,
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float | np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return a boolean query-by-node matrix of search results that meet ``min_cosine`` in double precision.

    The beam width never caps the match count: a query whose matches fill half the beam falls back to a brute-force
    scan of the shard, as do all queries when ``beam_width`` exceeds ``MAX_BEAM_WIDTH``. ``min_cosine`` may be
    a column vector with one threshold per query.
    """
    thresholds = np.broadcast_to(min_cosine, (len(queries), 1))
    match_mask = np.zeros((len(queries), len(unit_vectors)), bool)
    for batch in np.array_split(
        np.arange(len(queries)),
        1 + len(queries) * beam_width * unit_vectors.shape[1] // _BATCH_FLOATS,
    ):
        if beam_width <= MAX_BEAM_WIDTH:
            candidates = search(graph, queries[batch], beam_width)
            is_match = (
                cosine_similarities(unit_vectors, queries[batch], candidates)
                >= thresholds[batch]
            )
            match_mask[batch[np.nonzero(is_match)[0]], candidates[is_match]] = True
            batch = batch[2 * is_match.sum(axis=1) >= beam_width]
        for fallback_batch in np.array_split(batch, 1 + len(batch) // MAX_BATCH):
            match_mask[fallback_batch] = (
                queries[fallback_batch] @ unit_vectors.T >= thresholds[fallback_batch]
            )
    return match_mask
