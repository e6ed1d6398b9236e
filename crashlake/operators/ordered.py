"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. ``scan_groups`` instead range-partitions the rows
into similarly sized partitions, evaluates the window within each, and corrects groups that span
partition boundaries using partial aggregates from their other partitions::

    scan_groups(files, ["folder"], ["name"], file_no=row_number(), offset=sum_before("size"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from crashlake.functions.basics import ColumnOrName, as_column
from crashlake.operators.lookup import lookup_join
from crashlake.scratch import pin

SLICE_ID = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window function that gives the same result over per-partition aggregates as over the underlying rows."""

    value: Column
    window: Callable[
        [Column, WindowSpec], Column
    ]  # evaluates the function over an ordered window
    summary: Callable[
        [Column, Column], Column
    ]  # aggregates a partition, given its values and sort key
    merge: Callable[
        [Column, Column], Column
    ]  # combines the local result with the carry from other partitions


def _preceding_frame(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> WindowScan:
    """Sum ``value`` over the preceding rows of the group; 0 for the first row."""
    return WindowScan(
        as_column(value),
        window=lambda values, spec: F.sum(values).over(_preceding_frame(spec)),
        summary=lambda values, _: F.sum(values),
        merge=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def sum_after(value: ColumnOrName) -> WindowScan:
    """Sum ``value`` over the following rows of the group; 0 for the last row."""

    # Spark recomputes a frame starting at the next row for every row, so subtract the running sum from the total.
    def sum_following(values: Column, spec: WindowSpec) -> Column:
        total = F.sum(values).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        running_sum = F.sum(values).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return total - zeroifnull(running_sum)

    return replace(sum_before(value), window=sum_following)


def row_number() -> WindowScan:
    """Return the 1-based row number within the group as a 64-bit integer."""
    rows_before = sum_before(lit(1))
    return replace(
        rows_before, merge=lambda local, carry: rows_before.merge(local, carry) + 1
    )


def max_before(value: ColumnOrName) -> WindowScan:
    """Return the maximum non-null value over the preceding rows of the group."""
    return WindowScan(
        as_column(value),
        window=lambda values, spec: F.max(values).over(_preceding_frame(spec)),
        summary=lambda values, _: F.max(values),
        merge=greatest,
    )


def _offset_scan(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowScan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowScan(
        struct(as_column(value).alias("value")),
        window=lambda values, spec: offset_fn(values).over(spec),
        summary=boundary_agg,
        merge=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag(value: ColumnOrName) -> WindowScan:
    """Return the previous row's value; null for the first row of the group."""
    return _offset_scan(value, F.lag, max_by)


def lead(value: ColumnOrName) -> WindowScan:
    """Return the next row's value; null for the last row of the group."""
    return _offset_scan(value, F.lead, min_by)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, computed over each group sorted ascending by ``order_by``, which must have no ties.

    If ``keys`` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so materialise the result to give every consumer the same partitions.
    partitioned = pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_ID, spark_partition_id()
        )
    )
    spec = Window.partitionBy(SLICE_ID, *keys).orderBy(*order_by)
    local = partitioned.withColumns(
        {f"_own_{name}": scan.window(scan.value, spec) for name, scan in scans.items()}
    )
    joined = lookup_join(
        local,
        broadcast(_boundary_offsets(partitioned, keys, order_by, scans)),
        [SLICE_ID, *keys],
        "left",
    )
    results = [
        scan.merge(col(f"_own_{name}"), col(f"_others_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return joined.select(*df.columns, *results)


def _boundary_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scans: dict[str, WindowScan],
) -> DataFrame:
    """For groups that span partition boundaries, compute the values carried into each partition from the others.

    Such a group is always the first group of some partition. This bounds the groups to one per shuffle
    partition and the result to two rows per shuffle partition, regardless of data size.
    """
    if keys:
        first_groups = (
            partitioned.groupBy(SLICE_ID)
            .agg(F.min(struct(*keys)).alias("first"))
            .select("first.*")
        )
        partitioned = lookup_join(
            partitioned, broadcast(first_groups), keys, "left_semi"
        )
    summaries = partitioned.groupBy(SLICE_ID, *keys).agg(
        *[
            scan.summary(scan.value, struct(*order_by)).alias(name)
            for name, scan in scans.items()
        ]
    )
    by_partition = Window.partitionBy(*keys).orderBy(SLICE_ID)
    carry_columns = [
        scan.window(col(name), by_partition).alias(f"_others_{name}")
        for name, scan in scans.items()
    ]
    return summaries.select(SLICE_ID, *keys, *carry_columns)
