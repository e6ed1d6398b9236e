"""Exact medians from value counts. For an even number of values, the median is the mean of the middle two."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from crashlake.functions.basics import ColumnOrName, as_column
from crashlake.operators.ordered import scan_groups, sum_after, sum_before


def _is_median(n_below: Column, n_equal: Column, n_above: Column) -> Column:
    return F.abs(n_below - n_above) <= n_equal


def exact_median(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, name: str
) -> DataFrame:
    """Return ``keys`` and the median as column ``name`` for each group with at least one non-null value.

    Suited to high-cardinality values, which Spark's built-in median would collect in one task's memory.
    """
    histogram = (
        df.filter(isnotnull(value))
        .groupBy(*keys, as_column(value).alias("value"))
        .count()
    )
    cumulative = scan_groups(
        histogram, keys, ["value"], below=sum_before("count"), above=sum_after("count")
    )
    median_rows = cumulative.filter(
        _is_median(col("below"), col("count"), col("above"))
    )
    return median_rows.groupBy(*keys).agg(avg("value").alias(name))


def with_histogram_median(
    histogram: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's median as column ``name`` to a histogram with frequencies in ``count``.

    Suited to low-cardinality values, such as head counts, as each group's histogram is one window partition.
    """
    window = Window.partitionBy(*keys)
    count = col("count")
    cumsum = F.sum(count).over(
        window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = when(
        _is_median(cumsum - count, count, F.sum(count).over(window) - cumsum),
        col(value).cast("double"),
    )
    return histogram.withColumn(name, middle).withColumn(
        name, (F.min(name).over(window) + F.max(name).over(window)) / 2
    )
