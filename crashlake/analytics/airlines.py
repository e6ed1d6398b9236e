"""Safety records of aircraft operators: airlines, air forces and private owners.

The data can be heavily skewed by operator. Per-operator windows therefore run over daily totals,
which are bounded by the date range, and ordered scans of individual crashes are split into ranges.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    try_divide,
    unix_date,
    when,
)

from crashlake.functions.basics import known_sums, most_frequent
from crashlake.functions.derived import SEVERITIES
from crashlake.operators.lookup import lookup_join
from crashlake.operators.ordered import (
    max_before,
    row_number,
    scan_groups,
    sum_after,
    sum_before,
)
from crashlake.scratch import pin
from crashlake.warehouse.curation import plausible, read_crashes

TRAILING_DAYS = 365


def _filter_non_null_operator(crashes: DataFrame) -> DataFrame:
    return crashes.filter(isnotnull("operator"))


def summarize_operator_safety(crashes: DataFrame) -> DataFrame:
    """Summarize each operator. Pre-aggregating by type gives the type count and most frequent type without a join."""
    severity_counts = {
        f"n_{name.lower()}": count_if(col("crash_severity") == name)
        for name in SEVERITIES
    }
    per_type = (
        _filter_non_null_operator(crashes)
        .groupBy("operator", "type")
        .agg(
            F.count("*").alias("n_crashes"),
            *[count.alias(name) for name, count in severity_counts.items()],
            *known_sums("fatalities"),
            F.min("crash_date").alias("first_date"),
            F.max("crash_date").alias("last_date"),
        )
    )
    return per_type.groupBy("operator").agg(
        *known_sums("n_crashes", *severity_counts, "fatalities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("type").alias("n_types"),
        most_frequent("type", "n_crashes").alias("main_type"),
    )


def operator_safety_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's crash counts by severity, fatalities, date range and most frequent aircraft type."""
    return summarize_operator_safety(read_crashes(spark, data_dir))


def compute_crash_intervals(crashes: DataFrame) -> DataFrame:
    """Number each operator's crashes and compute the days since its previous crash and previous fatal crash."""
    ordered = scan_groups(
        _filter_non_null_operator(crashes).select(
            "report_id", "operator", "crash_date", "is_fatal"
        ),
        ["operator"],
        ["crash_date", "report_id"],
        crash_no=row_number(),
        last_crash=max_before("crash_date"),
        last_fatal=max_before(when(col("is_fatal"), col("crash_date"))),
    )
    return ordered.select(
        "report_id",
        "operator",
        "crash_date",
        "crash_no",
        datediff("crash_date", "last_crash").alias("days_since_crash"),
        datediff("crash_date", "last_fatal").alias("days_since_fatal"),
    )


def operator_crash_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crash, report the days since the operator's previous crash and previous fatal crash."""
    return compute_crash_intervals(read_crashes(spark, data_dir))


def compute_rolling_totals(crashes: DataFrame) -> DataFrame:
    """Return one row per operator and crash date, with rolling totals over that day and the preceding 364."""
    daily_totals = (
        _filter_non_null_operator(crashes)
        .groupBy("operator", "crash_date")
        .agg(
            F.count("*").alias("n_crashes"),
            *known_sums("fatalities"),
            F.max("fatalities").alias("worst"),
        )
    )
    trailing_window = (
        Window.partitionBy("operator")
        .orderBy("day_no")
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_totals.withColumn("day_no", unix_date("crash_date")).select(
        "operator",
        "crash_date",
        "n_crashes",
        F.sum("n_crashes").over(trailing_window).alias("crashes_365d"),
        F.sum("fatalities").over(trailing_window).alias("fatalities_365d"),
        F.max("worst").over(trailing_window).alias("worst_365d"),
    )


def operator_trailing_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's crashes and fatalities over the trailing 365 days."""
    return compute_rolling_totals(read_crashes(spark, data_dir))


def compute_fatality_concentration(crashes: DataFrame) -> DataFrame:
    """Rank operators with fatal crashes by fatalities, with their individual and cumulative shares of the total."""
    operator_fatalities = (
        _filter_non_null_operator(crashes)
        .filter("is_fatal")
        .groupBy("operator")
        .agg(*known_sums("fatalities"))
    )
    ranked = scan_groups(
        operator_fatalities,
        [],
        [-col("fatalities"), "operator"],
        position=row_number(),
        ahead=sum_before("fatalities"),
        behind=sum_after("fatalities"),
    )
    running_total = col("ahead") + col("fatalities")
    total = running_total + col("behind")
    shares = [
        (col("fatalities") / total).alias("share"),
        (running_total / total).alias("cumulative_share"),
    ]
    return ranked.select("operator", "fatalities", "position", *shares)


def operator_toll_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by fatalities and report their cumulative share (Pareto analysis)."""
    return compute_fatality_concentration(read_crashes(spark, data_dir))


def compute_excess_fatalities(crashes: DataFrame) -> DataFrame:
    """Compute observed and expected fatalities per operator, using fatality rates by manufacturer and decade."""
    peer_keys = ["aircraft_maker", "decade"]
    pre_aggregated = pin(
        plausible(crashes)
        .groupBy("operator", *peer_keys)
        .agg(F.count("*").alias("n_crashes"), *known_sums("aboard", "fatalities"))
    )
    peer_rates = pre_aggregated.groupBy(peer_keys).agg(
        (F.sum("fatalities") / F.sum("aboard")).alias("peer_rate")
    )
    totals = (
        lookup_join(_filter_non_null_operator(pre_aggregated), peer_rates, peer_keys)
        .groupBy("operator")
        .agg(
            F.sum("n_crashes").alias("n_crashes"),
            F.sum("fatalities").alias("observed"),
            F.sum(col("aboard") * col("peer_rate")).alias("expected"),
        )
    )
    return totals.withColumn("ratio", try_divide("observed", "expected"))


def operator_excess_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's fatalities with those expected for its mix of manufacturers and decades."""
    return compute_excess_fatalities(read_crashes(spark, data_dir))
