"""The curated layer: typed records enriched with maker, survivors and severity, partitioned by year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_subtract

from crashlake.functions.basics import block_filter_pushdown
from crashlake.functions.derived import (
    country_of,
    year_to_decade,
    has_plausible_counts,
    maker_of,
    classify_severity,
)
from crashlake.functions.parsing import parse_count, parse_date
from crashlake.schemas import COUNT_COLUMNS, CURATED
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.partitioned import PartitionedStore
from crashlake.sources.tables import read_table


def add_derived_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add derived columns to typed records and select the ``keep`` columns followed by the curated columns."""
    derived_cols = {
        "aircraft_maker": maker_of("type"),
        "survivors": try_subtract("aboard", "fatalities"),
        "is_fatal": col("fatalities") > 0,
        "crash_severity": classify_severity("fatalities", "aboard"),
        "year": F.year("crash_date"),
    }
    return df.withColumns(derived_cols).select(*keep, *CURATED.names)


def curate(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw string-typed reports into curated records. Supports batch and streaming DataFrames.

    No rows are dropped: unparseable dates and counts become null.
    """
    with_date = raw.withColumn("crash_date", block_filter_pushdown(parse_date("date")))
    return add_derived_columns(
        with_date.withColumns({name: parse_count(name) for name in COUNT_COLUMNS}), keep
    )


def dated_crashes(reports: DataFrame) -> DataFrame:
    """Return curated reports with a valid date, adding country and decade for analysis.

    All other report columns are passed through; column pruning skips those that an analysis does not use.
    """
    passthrough_cols = [name for name in reports.columns if name not in CURATED.names]
    crashes = curate(reports, keep=passthrough_cols).filter(
        col("crash_date").isNotNull()
    )
    return crashes.withColumns(
        {"country": country_of("location"), "decade": year_to_decade("year")}
    )


def plausible(crashes: DataFrame) -> DataFrame:
    """Filter to crashes whose counts are valid for rate calculations."""
    return (
        crashes.withColumn("plausible", block_filter_pushdown(has_plausible_counts()))
        .filter("plausible")
        .drop("plausible")
    )


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_crashes(read_table(spark, data_dir, "crash_reports"))


def curated_store(lake: Lakehouse) -> PartitionedStore:
    return lake.store("curated", CURATED)


def store_curated(raw: DataFrame, lake: Lakehouse) -> None:
    curated_store(lake).replace_all(curate(raw))


def curate_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate all published reports, overwrite the year-partitioned store, and return its contents."""
    lake = Lakehouse.at(spark, out_dir)
    store_curated(read_table(spark, data_dir, "crash_reports"), lake)
    return curated_store(lake).read()


def read_year_partition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2009
) -> DataFrame:
    """Curate all reports, then spot-check one year by reading only its partition."""
    lake = Lakehouse.at(spark, out_dir)
    store_curated(read_table(spark, data_dir, "crash_reports"), lake)
    return curated_store(lake).read_partition(year)
