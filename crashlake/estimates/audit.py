"""Sampling of crashes for manual audit."""

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.sampling import stratified_sample
from crashlake.warehouse.curation import read_crashes

STRATA = ("decade", "crash_severity")


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample stratified by decade and severity, weighted to represent all crashes."""
    crashes = read_crashes(spark, data_dir).select("report_id", *STRATA)
    return stratified_sample(crashes, STRATA, "report_id", one_in, seed)
