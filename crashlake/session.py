"""Spark session configuration tuned for the jobs. These settings affect performance, not results."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Reports are roughly sorted by date, so a task sends most of its rows to one year. Spark needs the
    # actual size of these skewed shuffle blocks, not an average, to split the year evenly.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The stages of a refresh generate mostly the same code. No job adds its own JARs, so they can
    # share one class loader and reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Streams accept arbitrarily late rows, so their state is stored on disk instead of the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SQL_DEFAULTS = {
    # Adaptive query execution (AQE) splits skewed join keys and years, and sizes shuffles and output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built per year or maker; the default of 128 groups would trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
}

# AQE coalesces small shuffle partitions but never splits them for an aggregation, so start with many.
MIN_CLUSTER_PARTITIONS = 2_000
PARTITIONS_PER_CORE = 4


def _parallelism_defaults(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    if not spark.sparkContext.master.startswith("local"):
        return {
            "spark.sql.shuffle.partitions": str(
                max(MIN_CLUSTER_PARTITIONS, PARTITIONS_PER_CORE * cores)
            )
        }
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Listing about 100 year partitions on local disk is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Even small inputs produce one file per year, which a single task would have to write sequentially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings from ``settings`` or spark-submit override this module's defaults."""
    builder = SparkSession.builder.appName("crashlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name, value in {**SQL_DEFAULTS, **_parallelism_defaults(spark)}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that an externally created session has not already set."""
    with ExitStack() as cleanup_stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup_stack.callback(spark.conf.unset, name)
        yield
