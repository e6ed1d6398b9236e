"""Read input tables as file streams and process them incrementally in scheduled runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crashlake.schemas import INPUT_TABLES

# Limit the files per micro-batch so that a failure retries one batch rather than the whole backlog.
BATCH_FILES_SETTING = "spark.crashlake.maxFilesPerBatch"
DEFAULT_BATCH_FILES = 10_000
# By default Spark skips a file that is a week older than the newest, such as one restored from a backup.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and new files in place, using its declared schema."""
    max_files_per_batch = spark.conf.get(BATCH_FILES_SETTING, str(DEFAULT_BATCH_FILES))
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The braces make the path a glob. Without them Spark rejects a table that is a single file.
    return reader.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def process_available(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_backlog(writer: DataStreamWriter) -> None:
    """Process the backlog, then restart from the checkpoint to pick up files that arrived in the meantime.

    An ``availableNow`` run only sees the files present when it starts, and a backlog can take hours.
    """
    process_available(writer)
    process_available(writer)
