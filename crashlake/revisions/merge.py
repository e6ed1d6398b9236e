"""Merge revisions into a year-partitioned store of curated reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crashlake.concurrency import run_concurrently
from crashlake.functions.basics import known_sum, known_sums
from crashlake.operators.top import filter_newer_rows
from crashlake.revisions.feed import (
    REVISION_ORDER,
    latest_revisions,
    is_upsert,
    is_valid_revision,
)
from crashlake.schemas import CURATED, INSTANT, LONG, columns, concat_schemas
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.partitioned import Partition, PartitionedStore
from crashlake.sources.tables import (
    empty_dataframe,
    read_if_present,
    read_table,
    overwrite_folder,
)
from crashlake.warehouse.curation import curate

log = logging.getLogger(__name__)

IDS = ("report_id", "revision_id")
REVISED_REPORTS = concat_schemas(columns(report_id=LONG, revision_id=LONG), CURATED)
APPLIED_REVISIONS = columns(report_id=LONG, revised_at=INSTANT, revision_id=LONG)


@dataclass(frozen=True)
class ReportStore:
    """Curated reports partitioned by year, each with the ID of the revision that last changed it.

    A separate log tracks applied revisions, including withdrawals. This makes merges idempotent
    and order-independent: an older revision never overwrites a newer one.
    """

    lake: Lakehouse

    @property
    def reports(self) -> PartitionedStore:
        return self.lake.store("revised_reports", REVISED_REPORTS)

    @property
    def applied_folder(self) -> str:
        return self.lake.folder("applied_revisions")

    @property
    def unusable_folder(self) -> str:
        return self.lake.folder("unusable_revisions")

    def load(self, published: DataFrame) -> None:
        """Overwrite the store with the published reports and clear the log of applied revisions."""
        overwrite_folder(
            empty_dataframe(self.lake.spark, APPLIED_REVISIONS), self.applied_folder
        )
        self.reports.replace_all(
            curate(
                published.withColumn("revision_id", lit(None).cast("long")), keep=IDS
            )
        )

    def set_aside_unusable(self, feed: DataFrame) -> None:
        """Quarantine invalid revisions, skipping duplicates and those already quarantined."""
        quarantined = read_if_present(
            self.lake.spark, self.unusable_folder, feed.schema
        )
        new_invalid = (
            feed.filter(~is_valid_revision())
            .distinct()
            .join(quarantined, "revision_id", "left_anti")
        )
        new_invalid.write.parquet(self.unusable_folder, mode="append")

    def merge(self, feed: DataFrame) -> set[Partition]:
        """Apply ``feed`` by rewriting each revised report's old and new year partitions, and return those years."""
        applied = read_if_present(
            self.lake.spark, self.applied_folder, APPLIED_REVISIONS
        )
        changes = pin(
            filter_newer_rows(
                latest_revisions(feed), applied, ["report_id"], REVISION_ORDER
            )
        )
        upserts = curate(changes.filter(is_upsert()), keep=IDS)
        existing = self.reports.read()
        # Only the IDs are scanned across all years. Full rows are read only from the affected years.
        superseded = existing.join(changes, "report_id", "left_semi")
        affected_years = self.reports.partitions_of(superseded.unionByName(upserts))
        unchanged = existing.filter(self.reports.within(affected_years)).join(
            changes, "report_id", "left_anti"
        )
        self.reports.replace_partitions(affected_years, unchanged.unionByName(upserts))
        # Update the log last, so that a retry after a failure reapplies the same changes idempotently.
        changes.select(APPLIED_REVISIONS.names).write.parquet(
            self.applied_folder, mode="append"
        )
        log.info("Rewrote %d years of %s", len(affected_years), self.reports.root)
        return affected_years


def merge_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the published reports, merge the full feed into them and return the merged reports."""
    store = ReportStore(Lakehouse.at(spark, out_dir))
    feed = read_table(spark, data_dir, "report_revisions")
    published = read_table(spark, data_dir, "crash_reports")
    run_concurrently(
        spark, [lambda: store.load(published), lambda: store.set_aside_unusable(feed)]
    )
    store.merge(feed)
    return store.reports.read()


def merge_and_count(store: ReportStore, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` and return per-year counts from before and after the merge."""
    before = pin(
        store.reports.read().groupBy("year").agg(count("*").alias("rows_before"))
    )
    rewritten_years = store.merge(feed)
    after = (
        store.reports.read()
        .groupBy("year")
        .agg(
            count("*").alias("rows_after"),
            known_sum("fatalities").alias("fatalities_after"),
        )
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("year")
        .agg(*known_sums("rows_before", "rows_after", "fatalities_after"))
        .withColumn("rewritten", store.reports.within(rewritten_years))
    )


def refresh_changed_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the store by rewriting only the affected year partitions, and return counts for every year."""
    store = ReportStore(Lakehouse.at(spark, out_dir))
    store.load(read_table(spark, data_dir, "crash_reports"))
    return merge_and_count(store, read_table(spark, data_dir, "report_revisions"))
