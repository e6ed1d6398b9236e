"""Stream writers with checkpointing and scratch table cleanup."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crashlake.scratch import scratch_scope
from crashlake.sources.lakehouse import Lakehouse


def checkpointed_writer(
    stream: DataFrame, lake: Lakehouse, name: str
) -> DataStreamWriter:
    """Return a writer that stores its checkpoint alongside its output, so both are moved and expired together."""
    return stream.writeStream.option(
        "checkpointLocation", lake.folder(f"stream_progress/{name}")
    )


def foreach_batch_writer(
    stream: DataFrame,
    lake: Lakehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its id, cleaning up scratch tables after every batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return checkpointed_writer(stream, lake, name).foreachBatch(process_with_cleanup)
