"""Monitor the revision feed: daily volumes and alerts on increased fatality counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from crashlake.functions.instants import utc_day
from crashlake.operators.lookup import skew_aware_join
from crashlake.revisions.feed import is_late, is_upsert, is_valid_revision
from crashlake.schemas import DATE, INT, LONG, TEXT, columns
from crashlake.scratch import pin
from crashlake.session import ROCKSDB_STATE_SETTINGS, unless_set
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.streaming.arrivals import process_backlog, stream_table
from crashlake.streaming.keyed_table import KeyedTable
from crashlake.streaming.sinks import foreach_batch_writer
from crashlake.warehouse.curation import curate

DAILY_REVISIONS = columns(revised_day=DATE, n_upserts=LONG, n_deletes=LONG, n_late=LONG)
FATALITY_ALERTS = columns(
    revision_id=LONG,
    report_id=LONG,
    published_fatalities=INT,
    revised_fatalities=INT,
    published_severity=TEXT,
    revised_severity=TEXT,
)


def daily_revisions_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake, "daily_revisions", DAILY_REVISIONS)


def daily_revisions_writer(feed: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Deduplicate valid revisions and count them by UTC revision date.

    Duplicates can arrive arbitrarily late, so a watermark cannot expire the deduplication state. It holds
    one id per revision, spread over the shuffle partitions; start the writer with ``ROCKSDB_STATE_SETTINGS``.
    """
    valid_revisions = feed.filter(is_valid_revision()).select(
        "revision_id",
        utc_day("revised_at").alias("revised_day"),
        is_upsert().alias("upsert"),
        is_late().alias("late"),
    )
    daily_counts = (
        valid_revisions.dropDuplicates(["revision_id"])
        .groupBy("revised_day")
        .agg(
            count_if("upsert").alias("n_upserts"),
            count_if(~col("upsert")).alias("n_deletes"),
            count_if("late").alias("n_late"),
        )
    )

    def write_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances when the batch is computed, so materialize it even if already committed.
        snapshot = pin(batch_df)
        daily_revisions_table(lake).update(snapshot, batch_id).replace(snapshot)

    return foreach_batch_writer(
        daily_counts, lake, "daily_revisions", write_daily_counts
    ).outputMode("complete")


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count upserts and deletes per revision date, handling duplicates and late data."""
    lake = Lakehouse.at(spark, out_dir)
    with unless_set(spark, ROCKSDB_STATE_SETTINGS):
        process_backlog(
            daily_revisions_writer(
                stream_table(spark, data_dir, "report_revisions"), lake
            )
        )
    return daily_revisions_table(lake).read()


def _parse_fatalities(raw: DataFrame, prefix: str, id_cols: list[str]) -> DataFrame:
    fatality_cols = [
        col("fatalities").alias(f"{prefix}_fatalities"),
        col("crash_severity").alias(f"{prefix}_severity"),
    ]
    return curate(raw, keep=id_cols).select(*id_cols, *fatality_cols)


def fatality_alerts_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake, "toll_alerts", FATALITY_ALERTS, ("revision_id",))


def fatality_alerts_writer(
    feed: DataFrame, lake: Lakehouse, reports: DataFrame
) -> DataStreamWriter:
    """Emit one alert per upsert whose fatalities exceed those in its published report.

    ``reports`` is static, so its fatality counts are parsed and stored once. Each batch reads only the buckets it needs.
    """
    published_fatalities = _parse_fatalities(reports, "published", ["report_id"])
    lookup_table = KeyedTable(
        lake,
        "published_tolls",
        published_fatalities.schema.toNullable(),
        ("report_id",),
    )
    lookup_table.load_once(published_fatalities)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        revised = pin(batch_df.distinct())
        published = lookup_table.update(revised, batch_id).stored()
        joined = skew_aware_join(
            revised, (published, ["report_id"]), spread_by="revision_id"
        )
        alerts = pin(
            joined.filter(col("revised_fatalities") > col("published_fatalities"))
        )
        fatality_alerts_table(lake).update(alerts, batch_id).upsert(alerts)

    upserts = _parse_fatalities(
        feed.filter(is_valid_revision() & is_upsert()),
        "revised",
        ["revision_id", "report_id"],
    )
    return foreach_batch_writer(upserts, lake, "toll_alerts", write_alerts)


def stream_toll_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a revised fatality count exceeds the published count, and return all alerts."""
    lake = Lakehouse.at(spark, out_dir)
    feed = stream_table(spark, data_dir, "report_revisions")
    process_backlog(
        fatality_alerts_writer(feed, lake, read_table(spark, data_dir, "crash_reports"))
    )
    return fatality_alerts_table(lake).read()
