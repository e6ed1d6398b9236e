"""Compute survival rates from occupant counts. This lightweight job doubles as a cluster smoke test."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crashlake.functions.basics import percent
from crashlake.sources.tables import read_table

log = logging.getLogger(__name__)


def with_survival_rate(counts: DataFrame) -> DataFrame:
    """Add survivors as a percentage of those aboard. The rate is not clamped, so invalid counts stay visible."""
    return counts.withColumn("survival_rate", percent("survivors", "aboard"))


def survival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the survival rate to ``survival_counts``, show the first rows and log the row count."""
    rates = with_survival_rate(read_table(spark, data_dir, "survival_counts"))
    rates.show(20)
    log.info("Computed %d survival rates", rates.count())
    return rates
