"""Fixed-size, mergeable sketches that avoid shuffling distinct values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    stack,
    when,
    xxhash64,
)

from crashlake.functions.basics import is_non_empty, known_sums
from crashlake.functions.derived import year_to_decade
from crashlake.sources.lakehouse import Lakehouse
from crashlake.sources.tables import overwrite_folder
from crashlake.warehouse.curation import read_crashes

DISTINCT_COUNT_COLUMNS = ("operator", "type", "location")

# 2**14 registers take 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketch size grows with accuracy, and a single task merges all the sketches for a manufacturer.
QUANTILE_ACCURACY = 1_000


def build_yearly_sketches(crashes: DataFrame) -> DataFrame:
    """Compute the crash count and HyperLogLog sketches of operators, types and locations for each year."""
    # Hash the values first because the sketch ignores empty strings.
    hashed_columns = {
        name: when(isnotnull(name), xxhash64(name)) for name in DISTINCT_COUNT_COLUMNS
    }
    sketches = [
        hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(f"{name}s")
        for name, column in hashed_columns.items()
    ]
    return crashes.groupBy("year").agg(count("*").alias("n_crashes"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year, per decade and overall, using only ``build_yearly_sketches`` output."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}s")).alias(f"n_{name}s")
        for name in DISTINCT_COUNT_COLUMNS
    ]
    measures = [*known_sums("n_crashes"), *estimates]
    periods = stack(
        lit(2), lit("year"), "year", lit("decade"), year_to_decade("year")
    ).alias("level", "period")
    per_period = sketches.select("*", periods).groupBy("level", "period").agg(*measures)
    return per_period.unionByName(
        sketches.agg(lit("all").alias("level"), *measures), allowMissingColumns=True
    )


def approx_distinct_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write yearly HyperLogLog sketches and use them to estimate distinct operators, types and locations."""
    sketches_path = Lakehouse.at(spark, out_dir).folder("yearly_sketches")
    return estimate_distinct_counts(
        overwrite_folder(
            build_yearly_sketches(read_crashes(spark, data_dir)), sketches_path
        )
    )


def estimate_casualty_quantiles(crashes: DataFrame) -> DataFrame:
    """Estimate quantiles per manufacturer and measure, with relative rank error at most 1 / ``QUANTILE_ACCURACY``."""
    counts = crashes.unpivot(
        "aircraft_maker", ["aboard", "fatalities"], "measure", "people"
    )
    summaries = (
        counts.filter(isnotnull("aircraft_maker") & (col("people") >= 0))
        .groupBy("aircraft_maker", "measure")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(
                "people", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return summaries.withColumns(quantiles).drop("quantiles")


def approx_toll_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of people aboard and fatalities for each aircraft manufacturer."""
    return estimate_casualty_quantiles(read_crashes(spark, data_dir))


def find_frequent_locations(crashes: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of crashes with a known location.

    Counts are exact: map-side aggregation reduces frequent locations before the shuffle, and rare ones
    spread evenly across partitions. Per-task frequent-items sketches would all be merged in a single task.
    """
    counts = (
        crashes.filter(is_non_empty("location"))
        .groupBy("location")
        .agg(count("*").alias("n_crashes"))
    )
    total = counts.agg(F.sum("n_crashes")).scalar()
    return counts.withColumn("n_total", total).filter(
        col("n_crashes") >= min_share * col("n_total")
    )


def frequent_crash_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent crash locations."""
    return find_frequent_locations(read_crashes(spark, data_dir))
