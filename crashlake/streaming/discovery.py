"""Discover unregistered partitions from the stream of new storage objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from crashlake.lake.partitions import PARTITION_KEY, find_unregistered_partitions
from crashlake.schemas import INT, LONG, TEXT, columns
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table
from crashlake.streaming.arrivals import process_backlog, stream_table
from crashlake.streaming.keyed_table import KeyedTable
from crashlake.streaming.sinks import foreach_batch_writer

ANNOUNCEMENTS = columns(schemaname=TEXT, tablename=TEXT, partition_year=INT, batch=LONG)


def announcements_table(lake: Lakehouse) -> KeyedTable:
    """Return the table of discovered partitions, each with the ``batch`` that first found it."""
    return KeyedTable(lake, "announced_partitions", ANNOUNCEMENTS, PARTITION_KEY)


def discovery_writer(
    objects: DataFrame, lake: Lakehouse, tables: DataFrame, partitions: DataFrame
) -> DataStreamWriter:
    """Record the year partitions of incoming objects, skipping those already registered or recorded."""

    def record_new_partitions(batch_df: DataFrame, batch_id: int) -> None:
        unregistered = pin(find_unregistered_partitions(batch_df, tables, partitions))
        update = announcements_table(lake).update(unregistered, batch_id)
        new_partitions = unregistered.join(
            update.stored(), list(PARTITION_KEY), "left_anti"
        )
        update.upsert(new_partitions.withColumn("batch", lit(batch_id).cast(LONG)))

    return foreach_batch_writer(
        objects.select("object_key"),
        lake,
        "announced_partitions",
        record_new_partitions,
    )


def stream_partition_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process new storage objects, record each unregistered year partition once, and return all found so far."""
    lake = Lakehouse.at(spark, out_dir)
    tables, partitions = (
        read_table(spark, data_dir, name)
        for name in ("catalog_tables", "catalog_partitions")
    )
    process_backlog(
        discovery_writer(
            stream_table(spark, data_dir, "lake_objects"), lake, tables, partitions
        )
    )
    return announcements_table(lake).read().drop("batch")
