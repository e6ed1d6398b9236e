"""Fallback parsing for dates that fail the strict format and are excluded from the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from crashlake.functions.parsing import parse_date, try_make_date
from crashlake.sources.tables import read_table

SLASH_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
ISO_DATE_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})\z"
TRAILING_TIME_PATTERN = r" \d{2}:\d{2}\z"

# Fallback formats in priority order: a regex and its capture group indices for year, month and day.
# Two-digit years are not guessed.
DATE_FORMATS = {
    "month_first": (SLASH_DATE_PATTERN, (3, 1, 2)),
    "iso": (ISO_DATE_PATTERN, (1, 2, 3)),
    "day_first": (SLASH_DATE_PATTERN, (3, 2, 1)),
}


def _parse_date_format(
    column: str, pattern: str, groups: tuple[int, int, int]
) -> Column:
    return when(
        col(column).rlike(pattern),
        try_make_date(*[regexp_extract(column, pattern, i) for i in groups]),
    )


def recover_dates(reports: DataFrame) -> DataFrame:
    """Reparse invalid report dates with the first format that yields a valid date, or set ``method`` to "none"."""
    undated = reports.filter(parse_date("date").isNull())
    cleaned = undated.withColumn(
        "bare_date", regexp_replace(trim("date"), TRAILING_TIME_PATTERN, "")
    )
    parsed = cleaned.withColumns(
        {
            method: _parse_date_format("bare_date", *fmt)
            for method, fmt in DATE_FORMATS.items()
        }
    )
    return parsed.select(
        "report_id",
        col("date").alias("raw_date"),
        coalesce(
            *[when(isnotnull(method), method) for method in DATE_FORMATS], lit("none")
        ).alias("method"),
        coalesce(*DATE_FORMATS).alias("recovered_date"),
    )


def recover_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unpadded, ISO and day-first dates for the reports that staging drops."""
    return recover_dates(read_table(spark, data_dir, "crash_reports"))
