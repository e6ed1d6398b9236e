"""Resolve the region, district or former name at the end of a location to its present-day country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lower,
    when,
    zeroifnull,
)

from crashlake.functions.basics import known_sums
from crashlake.operators.lookup import lookup_join
from crashlake.operators.top import top_n_per_group
from crashlake.scratch import pin
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import read_crashes


def resolve_place_countries(places: DataFrame) -> DataFrame:
    """Return the places whose parent chain reaches a country, with ``resolved_country`` and ``hops``.

    Uses pointer jumping: each iteration advances a place to its ancestor's current ancestor, doubling
    the depth covered. Depths are contiguous, so if no place resolves at the maximum depth covered, none
    can resolve deeper and any unfinished paths are stuck in cycles.
    """
    is_country = col("kind") == "country"
    paths = places.select(
        "place_id",
        when(~is_country, col("parent_id")).alias("ancestor_id"),
        when(is_country, 0).otherwise(1).alias("hops"),
        when(is_country, col("place_name")).alias("resolved_country"),
    )
    depth = 0
    while not paths.filter(
        isnotnull("resolved_country") & (col("hops") == depth)
    ).isEmpty():
        ancestor_paths = paths.toDF(
            "ancestor_id", "next_id", "further_hops", "country_reached"
        )
        paths = pin(
            lookup_join(paths, ancestor_paths, ["ancestor_id"], "left").select(
                "place_id",
                col("next_id").alias("ancestor_id"),
                (col("hops") + zeroifnull("further_hops")).alias("hops"),
                coalesce("resolved_country", "country_reached").alias(
                    "resolved_country"
                ),
            )
        )
        depth = 2 * depth + 1
    return paths.filter(isnotnull("resolved_country")).select(
        "place_id", "resolved_country", "hops"
    )


def totals_by_resolved_country(
    crashes: DataFrame, places: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by raw country and ``by``, then resolve the country. Ambiguous place names prefer a country."""
    totals = (
        crashes.groupBy(*by, "country")
        .agg(count("*").alias("n_crashes"), *known_sums("fatalities"))
        .withColumn("name", lower("country"))
    )
    normalised_places = places.withColumn("name", lower("place_name"))
    deduplicated = top_n_per_group(
        normalised_places, ["name"], [col("kind") != "country", "place_id"], 1
    )
    gazetteer = deduplicated.select("name", "place_id").join(
        resolve_place_countries(places), "place_id", "left"
    )
    status = (
        when(isnull("place_id"), "unknown")
        .when(isnull("hops"), "no_country")
        .otherwise("resolved")
    )
    return totals.join(gazetteer, "name", "left").select(
        *by,
        "country",
        status.alias("status"),
        "resolved_country",
        "hops",
        "n_crashes",
        "fatalities"
    )


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each country value in the fact table to a present-day country using the gazetteer."""
    crashes_with_country = read_crashes(spark, data_dir).filter(isnotnull("country"))
    return totals_by_resolved_country(
        crashes_with_country, read_table(spark, data_dir, "place_names")
    )


def present_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total crashes and fatalities by present-day country and decade, grouping unresolved crashes under null."""
    resolved = totals_by_resolved_country(
        read_crashes(spark, data_dir),
        read_table(spark, data_dir, "place_names"),
        ["decade"],
    )
    return resolved.groupBy("resolved_country", "decade").agg(
        count("country").alias("n_spellings"), *known_sums("n_crashes", "fatalities")
    )
