"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant that is within ``r // 2`` bit flips of one
(the *anchor*) and within the remaining radius of the other (the *probe*). Each fingerprint emits both
Hamming balls, and colliding variants produce the candidate pairs.

Variants are shuffled into *buckets* by their leading bits. All variants of a fingerprint in the same bucket
are shuffled as a single row and expanded by the receiving task. With ``r = 3`` and 8-bit bucket ids,
37 rows represent all 2,081 variants; with 64-bit bucket ids each row is one variant.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    isnull,
    lit,
    min_by,
    pandas_udf,
    shiftrightunsigned,
    split,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from crashlake.llm.clusters import union_components, with_component_leader
from crashlake.llm.rows import (
    PACKED_COLUMNS,
    ROW_STRUCT,
    pack_columns,
    text_bytes,
    text_hash,
)
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.scratch import pin

BITS = 64
SHINGLE_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# The bucket prefix is lengthened until at most this many distinct fingerprints share a prefix.
MAX_BUCKET_FINGERPRINTS = 16_384
BUCKET_BITS_STEP = 4

# Maximum number of hashes or variants a task expands at once.
_CHUNK_SIZE = 1 << 18


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a UTF-8 text's signed 64-bit fingerprint: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle, and one with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts have fingerprint zero and are linked like
    any other. Duplicate rows produce duplicate results, and ``component_id`` is null only if every id in the
    component is null. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints, distinct_fingerprints = _compute_fingerprint_components(
        docs, shingle_words, max_distance
    )
    components = pin(
        distinct_fingerprints.select(
            "fingerprint", col("leader.doc_id").alias("component_id")
        )
    )
    return skew_aware_join(
        fingerprints.drop("digest"), (components, ["fingerprint"]), spread_by="doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, the one with the smallest id, with all its columns."""
    fingerprints, distinct_fingerprints = _compute_fingerprint_components(
        docs, shingle_words, max_distance
    )
    join_keys = ["doc_id", "digest"]
    leaders = distinct_fingerprints.where(col("first") == col("leader")).select(
        "first.doc_id", "first.digest"
    )
    leaders = pin(
        lookup_join(
            fingerprints.groupBy(join_keys).count(), leaders, join_keys, "left_semi"
        )
    )
    packed = docs.select("doc_id", text_hash(), pack_columns(docs))
    deduplicated = lookup_join(
        packed, leaders.where(col("count") == 1), join_keys, "left_semi"
    )
    if not (duplicate_keys := leaders.where(col("count") > 1)).isEmpty():
        duplicate_rows = skew_aware_join(
            packed,
            (duplicate_keys, join_keys),
            spread_by=to_json(ROW_STRUCT),
            how="left_semi",
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy(join_keys).agg(
                min_by(ROW_STRUCT, F.hash(to_json(ROW_STRUCT))).alias(ROW_STRUCT)
            )
        )
    return deduplicated.select(PACKED_COLUMNS)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each bucket reduces its
    verified pairs to one edge per fingerprint, so the edge count stays linear in the cluster size. Edges found
    by multiple buckets are not deduplicated.
    """
    bucket_bits = _choose_bucket_bits(fingerprints, max_bucket_size)
    suffix_bits = BITS - bucket_bits
    anchor_radius = max_distance // 2
    probe_radius = (max_distance + 1) // 2
    bucket_masks = split(
        lit(",".join(map(str, _hamming_ball_masks(bucket_bits, probe_radius)))), ","
    ).cast("array<bigint>")
    bucketed = fingerprints.select(
        "fingerprint", explode(bucket_masks).alias("flips")
    ).select(
        "fingerprint",
        _bucket_id(bucket_bits).bitwiseXOR(col("flips")).alias("cell"),
        bit_count("flips").alias("spent"),
    )

    def find_bucket_edges(bucket: pd.DataFrame) -> pd.DataFrame:
        members, prefix_distances = (
            bucket.sort_values("fingerprint")[["fingerprint", "spent"]]
            .to_numpy(np.int64)
            .T
        )
        roots = np.arange(len(members))
        for left, right in _candidate_pairs(
            members,
            suffix_bits,
            anchor_radius - prefix_distances,
            probe_radius - prefix_distances,
        ):
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            union_components(roots, left[is_match], right[is_match])
        is_non_root = members != members[roots]
        return pd.DataFrame(
            {"a": members[is_non_root], "b": members[roots[is_non_root]]}
        )

    return bucketed.groupBy("cell").applyInPandas(
        find_bucket_edges, "a bigint, b bigint"
    )


def _compute_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their ``first`` row and component ``leader``."""

    @pandas_udf("bigint")
    def simhash_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [simhash(text, shingle_words) for text in texts], dtype="int64"
        )

    fingerprints = pin(
        docs.select(
            "doc_id", text_hash(), simhash_udf(text_bytes()).alias("fingerprint")
        )
    )
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    distinct_fingerprints = pin(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    return fingerprints, with_component_leader(
        distinct_fingerprints,
        "fingerprint",
        link_similar_fingerprints(distinct_fingerprints, max_distance),
        "first",
    )


def _bucket_id(bucket_bits: int) -> Column:
    return shiftrightunsigned("fingerprint", BITS - bucket_bits)


def _choose_bucket_bits(fingerprints: DataFrame, max_bucket_size: int) -> int:
    """Return the shortest prefix length with at most ``max_bucket_size`` fingerprints per prefix, even under skew."""
    for bucket_bits in range(2 * BUCKET_BITS_STEP, BITS, BUCKET_BITS_STEP):
        if (
            fingerprints.groupBy(_bucket_id(bucket_bits))
            .count()
            .where(col("count") > max_bucket_size)
            .count()
            == 0
        ):
            return bucket_bits
    return BITS


def _hamming_ball_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` of the lowest ``n_bits`` bits."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(n_bits), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _variants(
    members: np.ndarray, suffix_bits: int, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the suffix variants within each member's radius, along with the member's index."""
    suffixes = members & ((1 << suffix_bits) - 1)
    for radius in np.unique(radii[radii >= 0]):
        masks = _hamming_ball_masks(suffix_bits, radius)
        member_indices = np.flatnonzero(radii == radius)
        for chunk in np.array_split(
            member_indices, 1 + len(member_indices) * len(masks) // _CHUNK_SIZE
        ):
            yield (suffixes[chunk, None] ^ masks).ravel(), np.repeat(chunk, len(masks))


def _candidate_pairs(
    members: np.ndarray,
    suffix_bits: int,
    anchor_radii: np.ndarray,
    probe_radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (probe, anchor) index pairs of members that share a variant.

    One anchor per variant is enough, since it is within range of all the variant's probes, including other anchors.
    """
    if not (anchors := list(_variants(members, suffix_bits, anchor_radii))):
        return
    variants, anchor_indices = map(np.concatenate, zip(*anchors))
    variants, first_indices = np.unique(variants, return_index=True)
    variant_lookup = pd.Index(variants)
    anchor_indices = anchor_indices[first_indices]
    for probes, probe_indices in _variants(members, suffix_bits, probe_radii):
        matches = variant_lookup.get_indexer(probes)
        pairs = np.unique(
            probe_indices[matches >= 0] * len(members)
            + anchor_indices[matches[matches >= 0]]
        )
        yield np.divmod(pairs, len(members))
