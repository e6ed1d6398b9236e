"""Crash statistics by route leg."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    lit,
    split,
    transform,
)

from crashlake.functions.basics import known_sums
from crashlake.functions.derived import STOP_SEPARATOR, stops_of
from crashlake.warehouse.curation import read_crashes


def aggregate_by_route_leg(crashes: DataFrame) -> DataFrame:
    """Aggregate crashes by directed leg between two different stops. A crash counts once per leg of its route."""
    crashes_with_stops = crashes.filter(isnotnull("route")).withColumn(
        "stops", stops_of("route")
    )
    # Deduplicate legs as strings: array_distinct hashes strings but compares structs pairwise.
    legs = transform(
        "stops",
        lambda stop, index: concat(stop, lit(STOP_SEPARATOR), get("stops", index + 1)),
    )
    endpoints = split("leg", STOP_SEPARATOR, 2)
    crash_legs = crashes_with_stops.withColumn("leg", explode(array_distinct(legs)))
    return (
        crash_legs.withColumns({"origin": endpoints[0], "destination": endpoints[1]})
        .filter(col("origin") != col("destination"))
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("n_crashes"),
            *known_sums("fatalities"),
            count_distinct("operator").alias("n_operators"),
            F.max("crash_date").alias("last_date"),
        )
    )


def route_leg_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and fatalities for each route leg."""
    return aggregate_by_route_leg(read_crashes(spark, data_dir))
