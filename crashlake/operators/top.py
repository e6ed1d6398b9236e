"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, row_number, struct

from crashlake.functions.basics import ColumnOrName
from crashlake.operators.lookup import lookup_join


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark pushes the group limit (up to 1,000 by default) below the shuffle, so each task shuffles
    at most ``n`` rows per group regardless of group size.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_num).filter(col("position") <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by ``order_by``, treating null as the lowest value."""
    return top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop(
        "position"
    )


def filter_newer_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep rows of ``df`` that are strictly newer by ``order_by`` than all ``existing`` rows in their group."""
    high_watermarks = existing.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_newest")
    )
    joined = lookup_join(df, high_watermarks, keys, "left")
    return joined.filter(isnull("_newest") | (struct(*order_by) > col("_newest"))).drop(
        "_newest"
    )
