"""Validation rules, merge logic and lateness metrics for the revision feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from crashlake.functions.instants import seconds_between, utc_month
from crashlake.operators.medians import exact_median
from crashlake.operators.ordered import max_before, scan_groups
from crashlake.operators.prefilter import split_by_bloom_filter
from crashlake.operators.top import latest_per_group
from crashlake.schemas import RAW_COLUMNS
from crashlake.sources.tables import read_table

# A report's revisions are applied in event-time order (the source timestamp), regardless of arrival order.
REVISION_ORDER = ("revised_at", "revision_id")
LATE_AFTER_SECONDS = 3600


def read_reports_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "crash_reports"), read_table(
        spark, data_dir, "report_revisions"
    )


def is_valid_revision() -> Column:
    """Return whether a revision has a supported ``change_kind`` and a ``revised_at`` timestamp. Never null."""
    return coalesce(
        col("change_kind").isin("upsert", "delete"), lit(False)
    ) & isnotnull("revised_at")


def is_upsert() -> Column:
    return col("change_kind") == "upsert"


def lag_seconds() -> Column:
    return seconds_between("revised_at", "received_at")


def is_late() -> Column:
    return lag_seconds() > LATE_AFTER_SECONDS


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest valid revision for each report."""
    return latest_per_group(
        feed.filter(is_valid_revision()), ["report_id"], REVISION_ORDER
    )


def apply_revisions(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``feed`` to the raw reports. Updates preserve columns absent from the feed.

    Unrevised reports bypass the join: they are the majority, and their narratives make up most of the data.
    """
    new_values = struct(*RAW_COLUMNS).alias("new")
    changes = latest_revisions(feed).select(
        "report_id", is_upsert().alias("kept"), new_values
    )
    candidates, unchanged = split_by_bloom_filter(
        reports, feed.filter(is_valid_revision()), "report_id"
    )
    merged = candidates.join(changes, "report_id", "full").filter(
        isnull("kept") | col("kept")
    )
    updates = {
        name: when(col("kept"), col("new")[name]).otherwise(col(name))
        for name in RAW_COLUMNS
    }
    return merged.withColumns(updates).select(reports.columns).unionByName(unchanged)


def monthly_lateness(feed: DataFrame) -> DataFrame:
    """Compute lag and out-of-order metrics for deduplicated revisions, by UTC month of arrival."""
    revisions = feed.select(
        "revision_id", "report_id", "revised_at", "received_at"
    ).distinct()
    # Break arrival-time ties by event time so simultaneous arrivals are never out of order relative to each other.
    arrivals = scan_groups(
        revisions,
        ["report_id"],
        ["received_at", *REVISION_ORDER],
        newest_seen=max_before("revised_at"),
    ).withColumn("received_month", utc_month("received_at"))
    counts = arrivals.groupBy("received_month").agg(
        count("*").alias("n_revisions"),
        count_if(isnull("revised_at")).alias("n_unstamped"),
        count_if(is_late()).alias("n_late"),
        count_if(col("newest_seen") > col("revised_at")).alias("n_overtaken"),
        F.max(lag_seconds()).alias("max_lag"),
    )
    medians = exact_median(arrivals, ["received_month"], lag_seconds(), "median_lag")
    return counts.join(medians, "received_month", "left").select(
        "received_month",
        "n_revisions",
        "n_unstamped",
        "n_late",
        "n_overtaken",
        "median_lag",
        "max_lag",
    )


def revision_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per month how late revisions arrive and how many arrive out of order for their report."""
    return monthly_lateness(read_table(spark, data_dir, "report_revisions"))
