"""Audit how often severity defaults to "High" because of unknown counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, try_divide, when

from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curate

HIGH_SEVERITY_REASONS = (
    "unknown_fatalities",
    "unknown_aboard",
    "zero_aboard",
    "measured",
)


def count_high_severity_reasons(curated: DataFrame) -> DataFrame:
    """Count "High" severity records per year (including null) by the first matching reason."""
    reason = (
        when(col("crash_severity") != "High", None)
        .when(isnull("fatalities"), "unknown_fatalities")
        .when(isnull("aboard"), "unknown_aboard")
        .when(col("aboard") == 0, "zero_aboard")
        .otherwise("measured")
    )
    counts = (
        curated.select("year", reason.alias("why_high"))
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            count("why_high").alias("n_high"),
            *[
                count_if(col("why_high") == name).alias(f"n_{name}")
                for name in HIGH_SEVERITY_REASONS
            ],
        )
    )
    return counts.withColumn(
        "default_share", try_divide(col("n_high") - col("n_measured"), "n_high")
    )


def default_severity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per year how many "High" severities come from missing counts rather than recorded fatalities."""
    return count_high_severity_reasons(
        curate(read_table(spark, data_dir, "crash_reports"))
    )
