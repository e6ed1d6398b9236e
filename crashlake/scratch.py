"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from crashlake.sources.filesystem import hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Tracked per thread so concurrent jobs and micro-batches never delete each other's scratch data.
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    DataFrames may read from those folders, so consume or save them before the block exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(cleanup)


@cache
def _local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="crashlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return _local_scratch_folder()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the scratch root and register it for cleanup."""
    folder = f"{get_scratch_root(spark)}/crashlake-{label}-{uuid.uuid4().hex}"
    register_cleanup(lambda: _remove_scratch_folder(spark, folder))
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = hadoop_path(spark, folder)
    filesystem.delete(path, True)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch space and return a DataFrame that reads it.

    This truncates the lineage and freezes non-deterministic values. Unlike a cache, it survives
    executor loss and gives readers column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "pinned")
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def pin_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``pin``, but also return the row count, observed during the write to avoid an extra job."""
    observation = Observation()
    materialized_df = pin(rows.observe(observation, count(lit(1)).alias("n_rows")))
    return materialized_df, observation.get["n_rows"]


def pin_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data, even on failure."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(pin, build_df())


def unpin(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``pin``. It must not be read afterwards."""
    _remove_scratch_folder(
        materialized_df.sparkSession, _materialized_folders.pop(materialized_df)
    )
