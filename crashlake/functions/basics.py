"""Common column expressions shared by most jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return isnotnull(text) & (as_column(text) != "")


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def block_filter_pushdown(expensive_expr: Column) -> Column:
    """Wrap ``expensive_expr`` to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse
    each string more than once. It never pushes a filter on a generator's output, hence the single-row explode.
    """
    return explode(array(expensive_expr))


def known_sum(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def known_sums(*names: str) -> list[Column]:
    """Return a ``known_sum`` aggregate for each column, aliased to the original column name."""
    return [known_sum(name).alias(name) for name in names]


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if either input is null or ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def most_frequent(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls and breaking ties by the smallest value."""
    candidate = struct(
        (-as_column(frequency)).alias("rank"), as_column(value).alias("value")
    )
    return F.min(when(isnotnull(value), candidate))["value"]


def row_hash(*values: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the values, which can be shuffled instead of the full row.

    Each value is length-prefixed, so different rows never produce the same hash input and null is
    distinct from an empty string.
    """
    strings = [as_column(value).cast("string") for value in values]
    length_prefixed = [
        concat_ws(":", coalesce(octet_length(text), lit(-1)), text) for text in strings
    ]
    return sha2(concat_ws("|", *length_prefixed), 256)
