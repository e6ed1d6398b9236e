"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from crashlake.functions.basics import known_sums
from crashlake.operators.top import filter_newer_rows
from crashlake.schemas import CURATED, INSTANT, columns, concat_schemas
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.streaming.arrivals import process_backlog, stream_table
from crashlake.streaming.keyed_table import KeyedTable
from crashlake.streaming.sinks import foreach_batch_writer
from crashlake.warehouse.deliveries import (
    LANDING_ORDER,
    LINEAGE_SCHEMA,
    curate_deliveries,
    latest_landings,
)


def delivered_records_table(lake: Lakehouse) -> KeyedTable:
    """Return the table of curated records, which holds only the latest delivery of each file name."""
    return KeyedTable(
        lake,
        "delivered_records",
        concat_schemas(LINEAGE_SCHEMA, CURATED),
        ("file_name",),
    )


def deliveries_writer(files: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Load the latest delivery of each file name, replacing the records previously loaded for that name.

    Deliveries are ranked using only their metadata. They are tracked in a separate table from their records,
    so an empty delivery still supersedes older ones.
    """
    landings = KeyedTable(
        lake,
        "loaded_landings",
        concat_schemas(LINEAGE_SCHEMA, columns(landed_at=INSTANT)),
        ("file_name",),
    )

    def load_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        latest = latest_landings(batch_df.select(landings.schema.names))
        landings_update = landings.update(batch_df, batch_id)
        accepted = pin(
            filter_newer_rows(
                latest, landings_update.stored(), ["file_name"], LANDING_ORDER
            )
        )
        delivered_records_table(lake).update(accepted, batch_id).upsert(
            curate_deliveries(batch_df, accepted), accepted
        )
        landings_update.upsert(accepted)

    return foreach_batch_writer(files, lake, "delivered_records", load_deliveries)


def stream_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files and return the stored row and fatality counts by file name and year."""
    lake = Lakehouse.at(spark, out_dir)
    process_backlog(
        deliveries_writer(stream_table(spark, data_dir, "landed_files"), lake)
    )
    records = delivered_records_table(lake).read()
    return records.groupBy("file_name", "year", "file_id").agg(
        count("*").alias("n_rows"), *known_sums("fatalities")
    )
