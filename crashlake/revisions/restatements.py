"""Restatements of the published totals based on the revision feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    stack,
    struct,
    when,
    year,
)

from crashlake.functions.basics import known_sum, known_sums
from crashlake.functions.instants import utc_month
from crashlake.functions.parsing import parse_count, parse_date
from crashlake.operators.top import latest_per_group
from crashlake.revisions.feed import (
    REVISION_ORDER,
    latest_revisions,
    is_upsert,
    is_valid_revision,
    read_reports_and_feed,
)
from crashlake.scratch import pin
from crashlake.warehouse.curation import curate


def _totals_contribution() -> Column:
    """Return a raw record's contribution to the totals as a (year, fatalities) struct."""
    return struct(
        year(parse_date("date")).alias("year"),
        parse_count("fatalities").alias("fatalities"),
    )


def _monthly_deltas(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Return signed deltas by ``month``. Each published report gets a baseline row with a null month.
    Each month in which a report was revised retracts its old entry (-1) and adds its new one (+1).
    """
    published = reports.select("report_id", _totals_contribution().alias("published"))
    revisions = feed.filter(is_valid_revision()).withColumns(
        {
            "month": utc_month("received_at"),
            "entry": when(is_upsert(), _totals_contribution()),
        }
    )
    # Window partitions stay small because there is only one row per report and month.
    report_window = Window.partitionBy("report_id").orderBy("month")
    snapshots = latest_per_group(
        revisions, ["report_id", "month"], REVISION_ORDER
    ).withColumn("now", F.max(struct(*REVISION_ORDER, "entry")).over(report_window))
    changes = snapshots.withColumn("before", lag("now").over(report_window)).join(
        published, "report_id", "left"
    )
    old_entry = when(isnull("before"), col("published")).otherwise(col("before.entry"))
    signed_entries = stack(lit(2), lit(-1), old_entry, lit(1), "now.entry")
    deltas = changes.select("month", signed_entries.alias("sign", "entry"))
    baseline = published.select(lit(1).alias("sign"), col("published").alias("entry"))
    return deltas.unionByName(baseline, allowMissingColumns=True).select(
        "month", "sign", "entry.*"
    )


def totals_as_of_month_end(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Return crashes and fatalities per year as of the end of each month in which a revision arrived.

    Instead of replaying the reports for each month, this aggregates their deltas by month and year
    and sums them cumulatively over the months.
    """
    # There are few distinct months, so they fit in a single array.
    months = feed.agg(collect_set(utc_month("received_at"))).scalar()
    signed_fatalities = col("sign") * col("fatalities").cast("long")
    net_deltas = (
        _monthly_deltas(reports, feed)
        .filter(isnotnull("year"))
        .groupBy("month", "year")
        .agg(
            F.sum("sign").alias("n_crashes"),
            known_sum(signed_fatalities).alias("fatalities"),
        )
    )
    exploded = net_deltas.withColumn("months", months).withColumn(
        "known_month", explode("months")
    )
    return (
        exploded.filter(isnull("month") | (col("month") <= col("known_month")))
        .groupBy("known_month", "year")
        .agg(
            F.sum("n_crashes").alias("n_crashes"),
            F.sum("fatalities").alias("fatalities"),
        )
        .filter(col("n_crashes") > 0)
    )


def restated_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the yearly totals as they were known at the end of each month."""
    return totals_as_of_month_end(*read_reports_and_feed(spark, data_dir))


def severity_transitions(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate revised reports by published and current severity; null means no report exists on that side."""

    def select_severity(raw_df: DataFrame, prefix: str) -> DataFrame:
        curated = curate(raw_df, keep=["report_id"]).select(
            "report_id", "crash_severity", "fatalities"
        )
        return curated.toDF("report_id", f"{prefix}_severity", f"{prefix}_fatalities")

    latest = pin(latest_revisions(feed))
    return (
        latest.select("report_id")
        .join(
            select_severity(latest.filter(is_upsert()), "current"), "report_id", "left"
        )
        .join(select_severity(reports, "published"), "report_id", "left")
        .groupBy("published_severity", "current_severity")
        .agg(
            count("*").alias("n_reports"),
            *known_sums("published_fatalities", "current_fatalities"),
        )
    )


def severity_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's transitions between severity bands, including added and withdrawn reports."""
    return severity_transitions(*read_reports_and_feed(spark, data_dir))
