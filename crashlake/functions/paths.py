"""Column expressions for "/"-delimited storage paths and object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from crashlake.functions.basics import ColumnOrName, as_column, null_if_empty


def folder_of(path: ColumnOrName) -> Column:
    """Return the path up to and including its last "/", or an empty string if it has none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def ensure_trailing_slash(path: ColumnOrName) -> Column:
    path = as_column(path)
    return when(path.endswith("/"), path).otherwise(concat(path, lit("/")))


def is_parquet(path: ColumnOrName) -> Column:
    return as_column(path).endswith(".parquet")


def is_data_file(path: ColumnOrName) -> Column:
    """Return whether the path is a Parquet file visible to readers: no segment starts with "_" or "."."""
    return is_parquet(path) & ~as_column(path).rlike(r"(^|/)[_.]")


def extract_number(path: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return the integer captured by the first match of ``pattern``, or null if there is no match."""
    return null_if_empty(regexp_extract(path, pattern, group)).cast("int")
