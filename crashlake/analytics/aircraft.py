"""Crash statistics by aircraft manufacturer and type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from crashlake.functions.basics import is_non_empty, known_sum, known_sums, percent
from crashlake.functions.derived import year_to_decade, has_plausible_counts
from crashlake.operators.day_runs import with_run_start
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.scratch import pin
from crashlake.sources.lakehouse import Lakehouse
from crashlake.warehouse.curation import read_crashes
from crashlake.warehouse.models import Star, build_star, read_staging_rows


def summarize_by_manufacturer(star: Star) -> DataFrame:
    """Aggregate the fact rows that match all three dimensions by manufacturer and decade.

    Only rows with plausible counts contribute to the survival rate.
    """
    facts = star.fact.drop("year").withColumnsRenamed(
        {"crash_date": "date", "aircraft_type": "full_type"}
    )
    # Salt by partition id: fact rows have no id, so nothing else distinguishes duplicates.
    facts = skew_aware_join(
        facts,
        (star.dates, ["date"]),
        (star.aircraft, ["full_type"]),
        spread_by=spark_partition_id(),
    )
    # The operator dimension grows with the data, so pre-aggregate the facts before joining to it.
    pre_aggregated = facts.groupBy(
        "aircraft_maker",
        year_to_decade("year").alias("decade"),
        "full_type",
        "country",
        "operator",
    ).agg(
        count("*").alias("n_crashes"),
        *[
            known_sum(when(has_plausible_counts(), col(name))).alias(name)
            for name in ("aboard", "survivors")
        ],
    )
    totals = (
        lookup_join(
            pre_aggregated, star.operators, ["country", "operator"], "left_semi"
        )
        .groupBy("aircraft_maker", "decade")
        .agg(
            F.sum("n_crashes").alias("n_crashes"),
            count_distinct("full_type").alias("n_types"),
            count_distinct("operator").alias("n_operators"),
            count_distinct("country").alias("n_countries"),
            *known_sums("aboard", "survivors"),
        )
    )
    return totals.withColumn("survival_rate", percent("survivors", "aboard"))


def star_maker_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the star schema and compare survival rates by manufacturer and decade."""
    return summarize_by_manufacturer(
        build_star(read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir))
    )


def rank_top_aircraft_types(crashes: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` aircraft types per decade with their rank in the previous decade. Ties share a rank.

    Ranks are computed over distinct crash counts. A decade with c crashes has fewer than sqrt(2c) of
    them, which bounds the window size regardless of the number of distinct type names.
    """
    counts = (
        crashes.filter(is_non_empty("type"))
        .groupBy("decade", col("type").alias("aircraft_type"))
        .agg(count("*").alias("n_crashes"))
    )
    decade_window = Window.partitionBy("decade")
    n_higher_ranked = F.sum("n_types").over(
        decade_window.orderBy(desc("n_crashes"))
    ) - col("n_types")
    share = col("n_crashes") / F.sum(col("n_crashes") * col("n_types")).over(
        decade_window
    )
    ranks = (
        counts.groupBy("decade", "n_crashes")
        .agg(count("*").alias("n_types"))
        .select(
            "decade",
            "n_crashes",
            (n_higher_ranked + 1).cast("int").alias("type_rank"),
            share.alias("share"),
        )
    )
    previous_decade_window = (
        Window.partitionBy("aircraft_type").orderBy("decade").rangeBetween(-10, -10)
    )
    ranked = lookup_join(counts, ranks, ["decade", "n_crashes"])
    return ranked.withColumn(
        "previous_rank", F.max("type_rank").over(previous_decade_window)
    ).filter(col("type_rank") <= n)


def top_types_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten aircraft types by crash count per decade, with their rank in the previous decade."""
    return rank_top_aircraft_types(read_crashes(spark, data_dir))


def find_crash_streaks(
    crashes: DataFrame, max_gap_days: int = 30, min_crashes: int = 3
) -> DataFrame:
    """Sessionize crashes by aircraft type into streaks with gaps of at most ``max_gap_days``."""
    crashes_with_type = crashes.filter(is_non_empty("type")).withColumnRenamed(
        "type", "aircraft_type"
    )
    daily_keys = ["aircraft_type", "crash_date"]
    daily_totals = pin(
        crashes_with_type.groupBy(*daily_keys, "operator").agg(
            count("*").alias("n_crashes"), *known_sums("fatalities")
        )
    )
    streak_days = with_run_start(
        daily_totals.select(daily_keys).distinct(),
        ["aircraft_type"],
        "crash_date",
        max_gap_days,
    )
    streaks = (
        lookup_join(daily_totals, streak_days, daily_keys)
        .groupBy("aircraft_type", col("run_start").alias("start_date"))
        .agg(
            F.max("crash_date").alias("end_date"),
            F.sum("n_crashes").alias("n_crashes"),
            count_distinct("operator").alias("n_operators"),
            F.sum("fatalities").alias("fatalities"),
        )
    )
    return streaks.filter(col("n_crashes") >= min_crashes)


def type_crash_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of crashes of the same aircraft type, each within 30 days of the previous one."""
    return find_crash_streaks(read_crashes(spark, data_dir))
