"""Uniqueness and referential integrity checks for the star schema. Failures are reported, not raised."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from crashlake.functions.basics import known_sum
from crashlake.operators.lookup import lookup_join
from crashlake.sources.lakehouse import Lakehouse
from crashlake.warehouse.models import Star, build_star, read_staging_rows


def check_uniqueness(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting distinct keys (``n_checked``) and duplicated keys (``n_failed``)."""
    key_counts = dimension.groupBy(*keys).count()
    return key_counts.agg(
        count("*").alias("n_checked"), count_if(col("count") > 1).alias("n_failed")
    )


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting fact rows (``n_checked``) and orphaned ones (``n_failed``). The join is null-safe."""
    dimension_keys = dimension.select(*keys).distinct().withColumn("found", lit(True))
    key_counts = lookup_join(facts.groupBy(*keys).count(), dimension_keys, keys, "left")
    orphan_count = when(isnull("found"), col("count"))
    return key_counts.agg(
        known_sum("count").alias("n_checked"), known_sum(orphan_count).alias("n_failed")
    )


def check_star(star: Star) -> DataFrame:
    """Return one row per check. "operator_unique" is expected to fail: it warns against joining on operator alone."""
    facts = star.fact.withColumnsRenamed(
        {"aircraft_type": "full_type", "crash_date": "date"}
    )
    checks = {
        "aircraft_unique": check_uniqueness(star.aircraft, ["full_type"]),
        "date_unique": check_uniqueness(star.dates, ["date"]),
        "operator_pair_unique": check_uniqueness(
            star.operators, ["country", "operator"]
        ),
        "operator_unique": check_uniqueness(star.operators, ["operator"]),
        "fact_aircraft": check_referential_integrity(
            facts, star.aircraft, ["full_type"]
        ),
        "fact_date": check_referential_integrity(facts, star.dates, ["date"]),
        "fact_operator": check_referential_integrity(
            facts, star.operators, ["country", "operator"]
        ),
    }
    results = [
        result.select(lit(name).alias("check_name"), "*")
        for name, result in checks.items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("n_failed") == 0
    )


def dimension_key_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the star schema, then check dimension key uniqueness and referential integrity."""
    return check_star(
        build_star(read_staging_rows(spark, data_dir), Lakehouse.at(spark, out_dir))
    )
