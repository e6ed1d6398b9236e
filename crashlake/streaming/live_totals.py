"""Incrementally maintain current reports and their totals by year and severity from the revision feed.

Each batch reads and rewrites only the buckets of the revised reports, then subtracts their old values from
the totals and adds the new ones. Neither table is ever recomputed from the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from crashlake.functions.basics import known_sums
from crashlake.operators.top import filter_newer_rows
from crashlake.revisions.feed import REVISION_ORDER, latest_revisions, is_upsert
from crashlake.schemas import (
    CURATED,
    FLAG,
    INSTANT,
    INT,
    LONG,
    TEXT,
    columns,
    concat_schemas,
)
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.streaming.arrivals import process_backlog, stream_table
from crashlake.streaming.keyed_table import KeyedTable
from crashlake.streaming.sinks import foreach_batch_writer
from crashlake.warehouse.curation import curate

VERSION = columns(report_id=LONG, revised_at=INSTANT, revision_id=LONG, present=FLAG)
TOTALS = columns(
    year=INT, crash_severity=TEXT, n_crashes=LONG, aboard=LONG, fatalities=LONG
)
TOTAL_KEY = ("year", "crash_severity")
HEAD_COUNTS = ("aboard", "fatalities")


def _reports_table(lake: Lakehouse) -> KeyedTable:
    """Return the table with one row per report. Deletes leave a tombstone (``present`` is false) to block stale upserts."""
    return KeyedTable(
        lake, "live_reports", concat_schemas(VERSION, CURATED), ("report_id",)
    )


def _totals_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake, "live_totals", TOTALS)


def _signed_deltas(reports: DataFrame, sign: int) -> DataFrame:
    crashes = reports.filter(col("present") & isnotnull("year")).withColumn(
        "n_crashes", lit(1)
    )
    measures = [
        (sign * col(name).cast("long")).alias(name)
        for name in ("n_crashes", *HEAD_COUNTS)
    ]
    return crashes.select(*TOTAL_KEY, *measures)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*TOTAL_KEY)
        .agg(*known_sums("n_crashes", *HEAD_COUNTS))
        .filter(col("n_crashes") > 0)
    )


def load_published(reports: DataFrame, lake: Lakehouse) -> None:
    """Run the initial load of the reports and totals tables, unless they are already initialized."""
    null_revision_cols = {
        name: lit(None).cast(VERSION[name].dataType) for name in REVISION_ORDER
    }
    _reports_table(lake).load_once(
        curate(
            reports.withColumns({**null_revision_cols, "present": lit(True)}),
            keep=VERSION.names,
        )
    )
    _totals_table(lake).load_once(
        _sum_deltas(_signed_deltas(_reports_table(lake).read(), 1))
    )


def live_totals_writer(feed: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Apply revisions to the tables initialized by ``load_published``."""

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        latest = pin(latest_revisions(batch_df).withColumn("present", is_upsert()))
        reports_update = _reports_table(lake).update(latest, batch_id)
        existing = pin(reports_update.stored().join(latest, "report_id", "left_semi"))
        changes = pin(
            curate(
                filter_newer_rows(latest, existing, ["report_id"], REVISION_ORDER),
                keep=VERSION.names,
            )
        )
        reports_update.upsert(changes)

        superseded = existing.join(changes, "report_id", "left_semi")
        totals_update = _totals_table(lake).update(changes, batch_id)
        totals_update.replace(
            _sum_deltas(
                totals_update.stored()
                .unionByName(_signed_deltas(changes, 1))
                .unionByName(_signed_deltas(superseded, -1))
            )
        )

    return foreach_batch_writer(feed, lake, "live_totals", apply_revisions)


def read_live_reports(lake: Lakehouse) -> DataFrame:
    """Return the latest version of each report, excluding deleted reports."""
    return (
        _reports_table(lake)
        .read()
        .filter("present")
        .select("report_id", "revision_id", *CURATED.names)
    )


def read_live_totals(lake: Lakehouse) -> DataFrame:
    return _totals_table(lake).read()


def stream_revised_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new revisions and return the updated totals by year and severity."""
    lake = Lakehouse.at(spark, out_dir)
    load_published(read_table(spark, data_dir, "crash_reports"), lake)
    process_backlog(
        live_totals_writer(stream_table(spark, data_dir, "report_revisions"), lake)
    )
    return read_live_totals(lake)
