"""Outlier detection for the number of people aboard, by aircraft type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from crashlake.functions.basics import is_non_empty
from crashlake.operators.lookup import skew_aware_join
from crashlake.operators.medians import with_histogram_median
from crashlake.scratch import pin
from crashlake.warehouse.curation import read_crashes


def find_aboard_outliers(
    crashes: DataFrame, min_crashes: int = 10, max_deviations: float = 5
) -> DataFrame:
    """Return crashes whose ``aboard`` is more than ``max_deviations`` MADs from their aircraft type's median.

    The median absolute deviation (MAD) has a lower bound of one person. Both medians are exact and
    computed from one histogram of ``aboard`` per type, which avoids sorting the crash records.
    """
    eligible = crashes.filter((col("aboard") > 0) & is_non_empty("type"))
    eligible = eligible.select(
        "report_id", col("type").alias("aircraft_type"), "aboard"
    )
    histogram = eligible.groupBy("aircraft_type", "aboard").count()
    with_totals = histogram.withColumn(
        "n_crashes", F.sum("count").over(Window.partitionBy("aircraft_type"))
    )
    common_types = with_totals.filter(col("n_crashes") >= min_crashes)

    with_median = with_histogram_median(
        common_types, ["aircraft_type"], "aboard", "median_aboard"
    )
    deviations = with_median.withColumn(
        "distance", F.abs(col("aboard") - col("median_aboard"))
    )
    with_mad = with_histogram_median(
        deviations, ["aircraft_type"], "distance", "median_deviation"
    )
    outlier_bins = with_mad.filter(
        col("distance") > max_deviations * greatest("median_deviation", lit(1.0))
    )
    outlier_lookup = pin(outlier_bins.drop("count", "n_crashes", "distance"))
    return skew_aware_join(
        eligible, (outlier_lookup, ["aircraft_type", "aboard"]), spread_by="report_id"
    )


def aboard_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the crashes whose number aboard is implausible for their aircraft type."""
    return find_aboard_outliers(read_crashes(spark, data_dir))
