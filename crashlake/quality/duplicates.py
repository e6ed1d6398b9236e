"""Duplicate report detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unhex

from crashlake.functions.basics import row_hash
from crashlake.operators.lookup import skew_aware_join
from crashlake.schemas import REPORT_TEXT_COLUMNS
from crashlake.scratch import pin
from crashlake.sources.tables import read_table


def find_exact_duplicates(reports: DataFrame) -> DataFrame:
    """Return reports whose text columns all match those of a report with a lower ID.

    The text columns are read and hashed once, in full; only their 32-byte digests are shuffled.
    """
    digests = pin(
        reports.select(
            "report_id", unhex(row_hash(*REPORT_TEXT_COLUMNS)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("report_id").alias("kept_report_id"), count("*").alias("n_copies")
    )
    duplicates = skew_aware_join(
        digests,
        (pin(groups.filter(col("n_copies") > 1)), ["digest"]),
        spread_by="report_id",
    )
    return duplicates.filter(col("report_id") != col("kept_report_id")).drop("digest")


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports that inflate totals, each with the ID of the report to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "crash_reports"))
