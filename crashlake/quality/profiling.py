"""Data profiling for the raw text columns."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
    zeroifnull,
)

from crashlake.functions.basics import is_non_empty, known_sum
from crashlake.functions.parsing import parse_count, parse_date
from crashlake.operators.lookup import lookup_join
from crashlake.schemas import COUNT_COLUMNS, REPORT_TEXT_COLUMNS
from crashlake.scratch import pin
from crashlake.sources.tables import read_table

DIGEST_BYTES = 32


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` in the given text columns in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))


def _value_key() -> Column:
    """Return the grouping key for ``value``: its SHA-256 digest, or its raw bytes if shorter than a digest."""
    is_short = octet_length("value") < DIGEST_BYTES
    return (
        when(is_short, col("value").cast("binary"))
        .otherwise(unhex(sha2("value", 256)))
        .alias("stand_in")
    )


def count_by_value_key(unpivoted: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each full value per column, keeping its key and ``length`` but not its text."""
    keyed = unpivoted.select(
        "column_name", _value_key(), length("value").alias("length")
    )
    return keyed.groupBy(keyed.columns).agg(count("*").alias("n"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics for each given text column, even if the input is empty.

    Values are counted by digest. A second scan retrieves the mode, breaking ties by the smallest value.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    counts = pin(count_by_value_key(unpivoted))
    all_columns = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    by_column = counts.unionByName(all_columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    stats = pin(
        by_column.agg(
            known_sum(when(isnull("length"), col("n"))).alias("n_null"),
            known_sum(when(col("length") == 0, col("n"))).alias("n_empty"),
            count("length").alias("n_distinct"),
            F.max("length").alias("max_length"),
            zeroifnull(F.max(when(col("length") > 0, col("n")))).alias("top_count"),
        )
    )
    # Broadcast one row per column. If no value repeats, all values tie for the mode and need no lookup.
    top_counts = broadcast(stats.select("column_name", "top_count"))
    mode_keys = pin(
        counts.join(top_counts, "column_name")
        .filter("n = top_count AND n > 1")
        .drop("top_count")
    )
    non_empty = (
        unpivoted.filter(is_non_empty("value"))
        .join(top_counts, "column_name")
        .withColumn("stand_in", _value_key())
    )
    modes = lookup_join(
        non_empty, mode_keys, ["column_name", "stand_in"], "left"
    ).filter("top_count = 1 OR n IS NOT NULL")
    min_modes = modes.agg(
        *[
            F.min(when(col("column_name") == name, col("value"))).alias(name)
            for name in columns
        ]
    )
    top_values = min_modes.unpivot([], list(columns), "column_name", "top_value")
    return stats.join(top_values, "column_name").select(
        *stats.columns[:-1], "top_value", "top_count"
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, empty and distinct counts, maximum length and most frequent value."""
    return profile_text_columns(
        read_table(spark, data_dir, "crash_reports"), REPORT_TEXT_COLUMNS
    )


def profile_unparseable_values(reports: DataFrame) -> DataFrame:
    """Group unparseable date and count values by pattern, masking digits as "9" and letters as "a"."""
    parsed = {
        "date": parse_date("date"),
        **{name: parse_count(name) for name in COUNT_COLUMNS},
    }
    unparseable = reports.select(
        [when(value.isNull(), col(name)).alias(name) for name, value in parsed.items()]
    )
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    pattern = translate("value", string.digits + string.ascii_letters, mask_chars)
    return (
        value_counts(unparseable, list(parsed))
        .filter(isnotnull("value"))
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min("value").alias("example"),
        )
    )


def unreadable_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patterns of date and count values that curation silently converts to null."""
    return profile_unparseable_values(read_table(spark, data_dir, "crash_reports"))
