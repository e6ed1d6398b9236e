"""Read and write plain Parquet tables: inputs and unpartitioned side outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crashlake.schemas import INPUT_TABLES
from crashlake.scratch import pin, scratch_scope
from crashlake.sources.filesystem import exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet data at ``path``, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back. Intended for side outputs of modest size.

    ``df`` is materialized before any existing data is overwritten, so a failed computation leaves that data intact.
    """
    with scratch_scope():
        output = pin(df) if exists(df.sparkSession, path) else df
        output.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
