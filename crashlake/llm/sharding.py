"""Size-balanced sharding using range partitioning with sampled split points.

A record's key is a hash of its group (by default its text), suffixed in large groups with a hash of its id.
Keys are sampled with probability proportional to size, and the sample quantiles split the key space into
many more ranges than there are shards. The ranges are then measured exactly, and oversized ones are
resampled and split again. A shard consists of consecutive ranges, so its size error is that of one small range.

Only split points and samples are collected to the driver; ``MAX_RANGES`` and the shard count bound their number.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from crashlake.functions.basics import known_sum
from crashlake.llm.rows import PACKED_COLUMNS, pack_columns, text_or_empty
from crashlake.scratch import pin, scratch_scope

# Per-record overhead: the length prefix in a record file.
RECORD_HEADER_BYTES = 8

RANGES_PER_SHARD = 64
RANGE_SIZE = 128 << 20
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 8
MAX_SKEW_FACTOR = 2.0

_GROUP_BITS, _MEMBER_BITS = 38, 24


class KeyRange(NamedTuple):
    """Statistics for the keys from ``start`` (inclusive) to the next range's start (exclusive)."""

    start: int
    size: int
    n_rows: int
    n_keys: int


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text length (0 for null) plus the header."""
    return (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
        "size"
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, both zero-based, overwriting columns of the same name.

    Each shard's total ``size`` (default ``record_size``) differs from the mean by at most 1/32 of the mean
    or the largest record, whichever is greater. Records in the same ``group`` (default: identical text) get
    adjacent slots in one shard, unless their total size exceeds that bound: a group with a third of all rows
    is distributed like any other rows. Group order is randomized by ``seed``.

    Null and empty texts are separate groups, and a size that is null or below 1 counts as 1. Rows with the
    same id and group stay together, each in its own slot. With fewer records than shards, some shards are
    empty. The result does not depend on the input order or partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    group_hash = xxhash64(lit(seed), col("text") if group is None else group)
    key = shiftleft(_top_bits(group_hash, _GROUP_BITS), _MEMBER_BITS) + _top_bits(
        xxhash64("doc_id"), _MEMBER_BITS
    )
    size = greatest((record_size() if size is None else size).cast("bigint"), lit(1))
    keyed = docs.select(
        key.alias("key"),
        size.alias("size"),
        "doc_id",
        pack_columns(docs, replaced=["shard", "slot"]),
    )
    with scratch_scope():
        sizes = pin(keyed.select("key", "size"))
        total_size, max_record_size = sizes.agg(
            known_sum("size"), zeroifnull(F.max("size"))
        ).first()
        target_size = total_size / max(
            n_shards,
            min(MAX_RANGES, max(n_shards * RANGES_PER_SHARD, total_size // RANGE_SIZE)),
        )
        key = _group_preserving_key(
            sizes, max(MAX_SKEW_FACTOR * target_size, max_record_size)
        ).alias("key")
        key_stats = pin(
            sizes.groupBy(key).agg(
                F.sum("size").alias("size"), F.count("*").alias("n_rows")
            )
        )
        ranges = _build_balanced_ranges(key_stats, target_size)
    shards, first_slots = zip(*_assign_ranges_to_shards(ranges, n_shards))

    with_ranges = keyed.withColumn("key", key).withColumn("range", _range_index(ranges))
    offset = row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    return with_ranges.select(
        PACKED_COLUMNS,
        get(_array_literal(shards), col("range")).cast("int").alias("shard"),
        (get(_array_literal(first_slots), col("range")) + offset).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new ``output_dir`` as ``shard=N`` partitions with files in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _top_bits(hash_col: Column, n_bits: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - n_bits)


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal from one string, since a JVM call per element would take longer than the job."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_index(ranges: list[KeyRange]) -> Column:
    """Binary search for the index of the last range that starts at or before ``key``."""
    starts = _array_literal(key_range.start for key_range in ranges)
    strides = lit([1 << power for power in reversed(range(len(ranges).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(starts, index + stride) <= col("key"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _group_preserving_key(sizes: DataFrame, max_size: float) -> Column:
    """Clear the member bits of ``key``, except in groups larger than ``max_size``.

    There are fewer oversized groups than ranges, so they are safe to collect.
    """
    group = shiftright("key", _MEMBER_BITS)
    oversized_groups = (
        sizes.groupBy(group)
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > max_size)
    )
    is_oversized = group.isin([row[0] for row in oversized_groups.collect()])
    return when(is_oversized, col("key")).otherwise(shiftleft(group, _MEMBER_BITS))


def _build_balanced_ranges(key_stats: DataFrame, target_size: float) -> list[KeyRange]:
    """Split the keys into ranges of roughly ``target_size``. Only single-key ranges can remain oversized."""
    ranges = _measure_ranges(key_stats, [0])
    for attempt in count():
        oversized_flags = [
            int(key_range.size > MAX_SKEW_FACTOR * target_size and key_range.n_keys > 1)
            for key_range in ranges
        ]
        if not any(oversized_flags):
            return ranges
        probability = col("size") * (SAMPLES_PER_RANGE / target_size)
        is_sampled = (
            _top_bits(xxhash64(lit(attempt), "key"), 53) / float(1 << 53) < probability
        )
        sample = key_stats.filter(
            is_sampled
            & (get(_array_literal(oversized_flags), _range_index(ranges)) == 1)
        ).select("key", "size")
        starts = [key_range.start for key_range in ranges]
        by_range = groupby(
            sorted(sample.collect()), lambda row: bisect_right(starts, row.key)
        )
        split_points = {
            point
            for _, rows in by_range
            for point in _find_split_points(rows, target_size)
        }
        ranges = _measure_ranges(key_stats, sorted(split_points.union(starts)))


def _measure_ranges(key_stats: DataFrame, starts: list[int]) -> list[KeyRange]:
    ranges = [KeyRange(start, 0, 0, 0) for start in starts]
    totals = key_stats.groupBy(_range_index(ranges)).agg(
        F.sum("size"), F.sum("n_rows"), F.count("*")
    )
    for index, *stats in totals.collect():
        ranges[index] = KeyRange(starts[index], *stats)
    return ranges


def _find_split_points(
    sample: Iterable[tuple[int, int]], target_size: float
) -> Iterator[int]:
    """Yield split points from a range's sorted sample, so each part holds about ``target_size`` or one larger key."""
    running_size = 0.0
    for key, size in sample:
        sample_weight = max(size, target_size / SAMPLES_PER_RANGE)
        running_size += sample_weight
        if size >= target_size:
            yield from (key, key + 1)
            running_size = 0.0
        elif running_size > target_size:
            yield key
            running_size = sample_weight


def _assign_ranges_to_shards(
    ranges: list[KeyRange], n_shards: int
) -> Iterator[tuple[int, int]]:
    """Yield, for each range, the shard containing its midpoint and the slot of its first record."""
    total_size = max(1, sum(key_range.size for key_range in ranges))
    cumulative_size, next_slots = 0, [0] * n_shards
    for key_range in ranges:
        shard = min(
            n_shards - 1,
            (2 * cumulative_size + key_range.size) * n_shards // (2 * total_size),
        )
        yield shard, next_slots[shard]
        cumulative_size += key_range.size
        next_slots[shard] += key_range.n_rows
