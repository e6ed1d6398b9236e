"""Crash rankings and records by number of fatalities."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnotnull, lag, lead, zeroifnull

from crashlake.functions.basics import is_non_empty
from crashlake.operators.top import top_n_per_group
from crashlake.warehouse.curation import read_crashes


def rank_deadliest_by_country(crashes: DataFrame, n: int = 10) -> DataFrame:
    """Return each country's top ``n`` crashes by onboard plus ground fatalities, breaking ties by earliest date."""
    total_fatalities = col("fatalities").cast("long") + zeroifnull("ground")
    valid_crashes = crashes.filter(
        isnotnull("fatalities") & is_non_empty("country")
    ).withColumn("toll", total_fatalities)
    top_crashes = top_n_per_group(
        valid_crashes, ["country"], [desc("toll"), "crash_date", "report_id"], n
    )
    return top_crashes.select(
        "country", "position", "report_id", "crash_date", "operator", "toll"
    )


def deadliest_crashes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's ten deadliest crashes, including ground fatalities."""
    return rank_deadliest_by_country(read_crashes(spark, data_dir))


def _filter_new_running_max(df: DataFrame, date_window: WindowSpec) -> DataFrame:
    previous_max = F.max("fatalities").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("to_beat", zeroifnull(previous_max)).filter(
        col("fatalities") > col("to_beat")
    )


def find_record_breaking_crashes(crashes: DataFrame) -> DataFrame:
    """Return the crashes with more onboard fatalities than any crash on an earlier date.

    An all-time record must be the deadliest crash of its day and a record within its year. Only
    those few candidates, at most one per day, go through the unpartitioned window.
    """
    daily_deadliest = top_n_per_group(
        crashes.filter("is_fatal"), ["crash_date"], [desc("fatalities"), "report_id"], 1
    )
    yearly_records = _filter_new_running_max(
        daily_deadliest, Window.partitionBy("year").orderBy("crash_date")
    )
    date_window = Window.orderBy("crash_date")
    return _filter_new_running_max(yearly_records, date_window).select(
        "crash_date",
        "report_id",
        "operator",
        "fatalities",
        lag("fatalities").over(date_window).alias("previous_record"),
        datediff(lead("crash_date").over(date_window), "crash_date").alias("days_held"),
    )


def record_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes that set an all-time fatality record and how long each record stood."""
    return find_record_breaking_crashes(read_crashes(spark, data_dir))
