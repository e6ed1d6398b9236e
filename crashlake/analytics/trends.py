"""Time series aggregates and the dashboard cube."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lag,
    lead,
    month,
    sequence,
    when,
)

from crashlake.functions.basics import known_sums, percent
from crashlake.functions.derived import has_plausible_counts
from crashlake.functions.parsing import parse_hour
from crashlake.schemas import COUNT_COLUMNS
from crashlake.warehouse.curation import read_crashes

MOVING_AVERAGE_YEARS = 5


def compute_yearly_trend(crashes: DataFrame) -> DataFrame:
    """Compute trends for every year from the first crash to the last. The windows process only one row per year."""
    totals = crashes.groupBy(col("year").alias("crash_year")).agg(
        count("*").alias("n_crashes"),
        count_if("is_fatal").alias("n_fatal"),
        *known_sums("fatalities", "ground")
    )
    # Fill gaps: each year with crashes also generates rows for the missing years that follow it.
    gap_end_year = coalesce(
        lead("crash_year").over(Window.orderBy("crash_year")) - 1, "crash_year"
    )
    exploded = totals.withColumn("until", gap_end_year).withColumn(
        "year", explode(sequence("crash_year", "until"))
    )
    is_crash_year = col("year") == col("crash_year")
    measures = ("n_crashes", "n_fatal", "fatalities", "ground")
    gap_filled = exploded.select(
        "year",
        *[when(is_crash_year, col(name)).otherwise(0).alias(name) for name in measures]
    )

    year_window = Window.orderBy("year")
    return gap_filled.withColumns(
        {
            "crash_change": col("n_crashes") - lag("n_crashes").over(year_window),
            "avg_fatalities_5y": avg("fatalities").over(
                year_window.rowsBetween(1 - MOVING_AVERAGE_YEARS, 0)
            ),
            "total_fatalities": F.sum("fatalities").over(
                year_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def yearly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly crashes and fatalities with year-over-year change, five-year moving average and running total."""
    return compute_yearly_trend(read_crashes(spark, data_dir))


def build_dashboard_cube(crashes: DataFrame) -> DataFrame:
    """Build a cube over year, country and severity. ``level`` is the bitmask of rolled-up dimensions (4, 2 and 1).

    Pre-aggregate at the finest grain so that the cube expands a few aggregate rows rather than every crash.
    """
    dimensions = ("year", "country", "crash_severity")
    pre_aggregated = crashes.groupBy(*dimensions).agg(
        count("*").alias("n_crashes"), *known_sums(*COUNT_COLUMNS)
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        *known_sums("n_crashes", *COUNT_COLUMNS)
    )
    return cube.select("level", *dimensions, "n_crashes", *COUNT_COLUMNS)


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of year, country and severity."""
    return build_dashboard_cube(read_crashes(spark, data_dir))


def compute_seasonality(crashes: DataFrame) -> DataFrame:
    """Aggregate crashes by month and local hour (null if unknown). The fatality rate uses only plausible counts."""
    total_fatalities, total_aboard = (
        F.sum(when(has_plausible_counts(), col(name)))
        for name in ("fatalities", "aboard")
    )
    return crashes.groupBy(
        month("crash_date").alias("month"), parse_hour("time").alias("hour")
    ).agg(
        count("*").alias("n_crashes"),
        count_if("is_fatal").alias("n_fatal"),
        percent(total_fatalities, total_aboard).alias("fatality_rate"),
    )


def crashes_by_month_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crash counts and fatality rates by month and hour of day."""
    return compute_seasonality(read_crashes(spark, data_dir))
