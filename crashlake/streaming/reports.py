"""Streaming jobs that process newly published reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from crashlake.functions.derived import maker_of
from crashlake.schemas import CURATED, DATE, LONG, TEXT, columns, concat_schemas
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.partitioned import format_partition_value, rebalance_by
from crashlake.sources.tables import read_if_present
from crashlake.streaming.arrivals import process_backlog, stream_table
from crashlake.streaming.keyed_table import KeyedTable
from crashlake.streaming.sinks import checkpointed_writer, foreach_batch_writer
from crashlake.warehouse.curation import curate, dated_crashes

STREAMED_REPORTS = concat_schemas(columns(report_id=LONG), CURATED)
LIVE_AIRCRAFT = columns(
    full_type=TEXT, aircraft_maker=TEXT, n_crashes=LONG, first_date=DATE, last_date=DATE
)


def curated_reports_writer(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Append curated reports, partitioned by year. The file sink's metadata log hides files from failed batches."""
    curated = rebalance_by(curate(reports, keep=["report_id"]), "year").withColumn(
        "year", format_partition_value("year")
    )
    writer = (
        checkpointed_writer(curated, lake, "streamed_reports")
        .format("parquet")
        .partitionBy("year")
    )
    return writer.options(path=lake.folder("streamed_reports"), compression="snappy")


def read_streamed_reports(lake: Lakehouse) -> DataFrame:
    return read_if_present(
        lake.spark, lake.folder("streamed_reports"), STREAMED_REPORTS
    )


def stream_curate_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate new reports, append each exactly once, and return all stored reports."""
    lake = Lakehouse.at(spark, out_dir)
    process_backlog(
        curated_reports_writer(stream_table(spark, data_dir, "crash_reports"), lake)
    )
    return read_streamed_reports(lake)


def live_aircraft_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(lake, "live_aircraft", LIVE_AIRCRAFT, ("full_type",))


def aircraft_dimension_writer(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Upsert each aircraft type in a batch with its crash count and date range. All state is kept in the table."""

    def aggregate_by_type(df: DataFrame) -> DataFrame:
        date_range = [
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        return df.groupBy("full_type").agg(
            F.sum("n_crashes").alias("n_crashes"), *date_range
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = pin(aggregate_by_type(batch_df))
        update = live_aircraft_table(lake).update(batch_stats, batch_id)
        merged_stats = aggregate_by_type(
            update.stored().select(batch_stats.columns).union(batch_stats)
        )
        update.replace(merged_stats.withColumn("aircraft_maker", maker_of("full_type")))

    crashes = (
        dated_crashes(reports)
        .filter(isnotnull("type"))
        .select("type", lit(1), "crash_date", "crash_date")
    )
    crash_stats = crashes.toDF("full_type", "n_crashes", "first_date", "last_date")
    return foreach_batch_writer(crash_stats, lake, "live_aircraft", merge_batch)


def stream_aircraft_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the aircraft dimension from new reports and return it."""
    lake = Lakehouse.at(spark, out_dir)
    process_backlog(
        aircraft_dimension_writer(stream_table(spark, data_dir, "crash_reports"), lake)
    )
    return live_aircraft_table(lake).read()
