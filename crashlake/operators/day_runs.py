"""Group nearby dates into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lead, least, when


def with_run_start(
    df: DataFrame, keys: Sequence[str], day: str, max_gap_days: int
) -> DataFrame:
    """Add ``run_start``, the first day of each row's run. A gap above ``max_gap_days`` starts a new run.

    ``df`` must have one row per group and day, so that the date range bounds the window partition size.
    """
    by_day = Window.partitionBy(*keys).orderBy(day)
    continues_run = datediff(day, lag(day).over(by_day)) <= max_gap_days
    marked = df.withColumn("run_start", when(continues_run, None).otherwise(col(day)))
    return marked.withColumn(
        "run_start",
        F.max("run_start").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
    )


def days_to_nearest(keys: Sequence[str], day: str) -> Column:
    """Return the days to the group's nearest other date, or null if none. Expects one row per group and day."""
    by_day = Window.partitionBy(*keys).orderBy(day)
    return least(
        datediff(day, lag(day).over(by_day)), datediff(lead(day).over(by_day), day)
    )
