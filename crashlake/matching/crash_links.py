"""Cluster reports that refer to the same accident or the same airframe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    stack,
    trim,
    upper,
    year,
)

from crashlake.functions.basics import is_non_empty, known_sums
from crashlake.operators.components import with_component
from crashlake.operators.day_runs import days_to_nearest, with_run_start
from crashlake.operators.lookup import skew_aware_join
from crashlake.operators.ordered import row_number, scan_groups
from crashlake.scratch import pin
from crashlake.warehouse.curation import read_crashes

# Composite key of two strings. Crashes that share a match key are linked.
MATCH_KEY = ["clue", "qualifier"]
# Date tolerance between reports of one accident, e.g. to allow for local time versus UTC.
MAX_DAYS_APART = 1


def _normalize_identifier(column: str) -> Column:
    """Strip non-alphanumeric characters from a registration or serial number and uppercase it."""
    return upper(regexp_replace(column, "[^A-Za-z0-9]+", ""))


def _build_match_keys(
    crashes: DataFrame, single_key: Column, key_pair: tuple[Column, Column]
) -> DataFrame:
    """Return up to two match key rows per crash: one for ``single_key`` and one for the composite ``key_pair``."""
    stacked = stack(
        lit(2),
        single_key,
        lit(None).cast("string"),
        key_pair[0],
        coalesce(key_pair[1], lit("")),
    )
    match_keys = crashes.select("report_id", "crash_date", stacked.alias(*MATCH_KEY))
    return pin(
        match_keys.filter(is_non_empty("clue") & ~col("qualifier").eqNullSafe(""))
    )


def _cluster_members(
    match_keys: DataFrame, groups: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Merge overlapping groups and return cluster details for every crash that matches another.

    Each match key joins on ``join_keys`` to one of ``groups``, identified by its minimum report id. A crash
    in two groups forms an edge between them, so the graph has one node per group rather than per crash.
    """
    matched_groups = pin(groups.filter(col("group_size") > 1))
    memberships = skew_aware_join(
        match_keys, (matched_groups, join_keys), spread_by="report_id"
    )
    edges = pin(
        memberships.groupBy("report_id", "crash_date").agg(
            F.min("group").alias("a"), F.max("group").alias("b")
        )
    )
    members = with_component(edges, "a", links=edges).select(
        "report_id", "crash_date", "component"
    )
    clusters = members.groupBy("component").agg(
        F.min("report_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.min("crash_date").alias("first_date"),
    )
    return skew_aware_join(
        members, (pin(clusters), ["component"]), spread_by="report_id"
    ).drop("component")


def cluster_accidents(crashes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cluster crashes at most a day apart that match on registration, or on operator and location."""
    operator, location = (lower(trim(name)) for name in ("operator", "location"))
    match_keys = _build_match_keys(
        crashes, _normalize_identifier("registration"), (operator, location)
    )
    day_keys = [*MATCH_KEY, "crash_date"]
    daily_counts = match_keys.groupBy(day_keys).agg(
        F.min("report_id").alias("least_id"), count("*").alias("n_crashes")
    )
    # Most crashes have no match, so filter them out before the remaining window functions.
    has_match = (col("n_crashes") > 1) | (
        days_to_nearest(MATCH_KEY, "crash_date") <= MAX_DAYS_APART
    )
    matched_days = daily_counts.withColumn("has_partner", has_match).filter(
        "has_partner"
    )
    by_run = Window.partitionBy(*MATCH_KEY, "run_start")
    groups = with_run_start(
        matched_days, MATCH_KEY, "crash_date", MAX_DAYS_APART
    ).select(
        *day_keys,
        F.min("least_id").over(by_run).alias("group"),
        F.sum("n_crashes").over(by_run).alias("group_size"),
    )
    members = _cluster_members(match_keys, groups, day_keys)
    return crashes.join(members.drop("crash_date"), "report_id", "left").select(
        "report_id",
        coalesce("cluster_id", "report_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        coalesce("first_date", "crash_date").alias("first_date"),
        *keep,
    )


def same_crash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate reports so that each accident is counted once."""
    return cluster_accidents(read_crashes(spark, data_dir))


def accident_totals(crashes: DataFrame) -> DataFrame:
    """Return yearly totals as reported and deduplicated by accident, using each accident's maximum fatalities."""
    clustered = cluster_accidents(crashes, keep=["fatalities"])
    accidents = clustered.groupBy("cluster_id", year("first_date").alias("year")).agg(
        count("*").alias("n_reports"),
        F.sum("fatalities").alias("reported_fatalities"),
        F.max("fatalities").alias("fatalities"),
    )
    totals = known_sums("n_reports", "fatalities", "reported_fatalities")
    return accidents.groupBy("year").agg(count("*").alias("n_accidents"), *totals)


def distinct_accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate and near-duplicate reports inflate yearly crash and fatality counts."""
    return accident_totals(read_crashes(spark, data_dir))


def cluster_airframes(crashes: DataFrame) -> DataFrame:
    """Cluster crashes that match on registration, or on serial number and maker, regardless of date."""
    match_keys = _build_match_keys(
        crashes,
        _normalize_identifier("registration"),
        (_normalize_identifier("serial_no"), col("aircraft_maker")),
    )
    groups = match_keys.groupBy(MATCH_KEY).agg(
        F.min("report_id").alias("group"), count("*").alias("group_size")
    )
    members = _cluster_members(match_keys, groups, MATCH_KEY)
    numbered = scan_groups(
        members, ["cluster_id"], ["crash_date", "report_id"], report_no=row_number()
    )
    return (
        crashes.select("report_id")
        .join(numbered, "report_id", "left")
        .select(
            "report_id",
            coalesce("cluster_id", "report_id").alias("airframe_id"),
            coalesce("cluster_size", lit(1)).alias("n_reports"),
            coalesce("report_no", lit(1)).alias("report_no"),
        )
    )


def airframe_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each airframe's accident history across registration changes."""
    return cluster_airframes(read_crashes(spark, data_dir))
