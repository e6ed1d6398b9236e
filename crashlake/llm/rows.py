"""Helpers for reading corpus tables and passing a caller's columns through an operator without name collisions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

ROW_STRUCT = "row"
PACKED_COLUMNS = f"{ROW_STRUCT}.*"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quoted_col(name: str) -> Column:
    """Return the column ``name``, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def pack_columns(df: DataFrame, replaced: Collection[str] = ()) -> Column:
    """Pack the columns of ``df`` into a struct to avoid name collisions; select ``PACKED_COLUMNS`` to unpack it.

    Columns listed in ``replaced``, which the operator's output overwrites, are excluded.
    """
    return struct(
        *[quoted_col(name) for name in df.columns if name.lower() not in replaced]
    ).alias(ROW_STRUCT)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced, so that Python code can decode it."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_hash() -> Column:
    """Hash ``text`` so that rows sharing an id can be distinguished without shuffling their texts."""
    return xxhash64("text").alias("digest")
