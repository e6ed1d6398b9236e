"""Validate reports and quarantine those with unparseable or impossible values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, greatest, least, when

from crashlake.functions.basics import is_non_empty
from crashlake.functions.parsing import parse_count, parse_date
from crashlake.operators.controls import check_same_counts
from crashlake.schemas import COUNT_COLUMNS
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import read_table


def with_quarantine_reasons(reports: DataFrame) -> DataFrame:
    """Add a comma-separated ``reasons`` column of failed validation rules, empty for valid reports."""
    counts = {name: col(f"{name}_count") for name in COUNT_COLUMNS}
    rules = {
        "bad_date": parse_date("date").isNull(),
        "missing_count": ~is_non_empty("aboard") | ~is_non_empty("fatalities"),
        "bad_count": greatest(
            *[is_non_empty(name) & count.isNull() for name, count in counts.items()]
        ),
        "negative_count": least(*counts.values()) < 0,
        "none_aboard": counts["aboard"] == 0,
        "excess_fatalities": counts["fatalities"] > counts["aboard"],
    }
    reasons = concat_ws(
        ",", *[when(is_violated, reason) for reason, is_violated in rules.items()]
    )
    parsed = reports.withColumns(
        {f"{name}_count": parse_count(name) for name in COUNT_COLUMNS}
    )
    return parsed.select(*reports.columns, reasons.alias("reasons"))


def validate_and_store_reports(reports: DataFrame, path: str) -> DataFrame:
    """Store each report under ``verdict=accepted`` or ``verdict=quarantined`` and return the store.

    One write serves both sides, so the input is read once and they are replaced together.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    validated = with_quarantine_reasons(reports).withColumn("verdict", verdict)
    validated.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="verdict"
    )
    stored = reports.sparkSession.read.schema(validated.schema).parquet(path)
    check_same_counts(reports, stored)
    return stored


def quarantine_bad_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store accepted and quarantined reports separately, and return the latter with reasons and raw values."""
    path = Lakehouse.at(spark, out_dir).folder("screened_reports")
    stored = validate_and_store_reports(
        read_table(spark, data_dir, "crash_reports"), path
    )
    return stored.filter(col("verdict") == "quarantined").select(
        "report_id", "reasons", "date", *COUNT_COLUMNS
    )
