"""Imputation of missing ``aboard`` counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    forall,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from crashlake.estimates.traits import is_holdout, line_of_business, model_family
from crashlake.functions.basics import known_sums
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.medians import with_histogram_median
from crashlake.scratch import pin
from crashlake.warehouse.curation import read_crashes

log = logging.getLogger(__name__)

PEER_FEATURES = ("family", "business", "aircraft_maker", "decade")

# Peer groups in fallback order, from most to least specific, each with its minimum sample size.
PEER_GROUPS = (
    (("family", "business"), 3),
    (("family",), 2),
    (("aircraft_maker", "business"), 3),
    (("decade", "business"), 5),
    (("decade",), 5),
    ((), 1),
)
PEER_KEY = ["breadth", "shared_traits"]


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into one row per peer group, skipping groups for which it has a null feature."""
    groups = [
        struct(
            lit(fallback_level).alias("breadth"),
            array([col(feature).cast("string") for feature in features])
            .cast("array<string>")
            .alias("shared_traits"),
            lit(min_examples).alias("min_examples"),
        )
        for fallback_level, (features, min_examples) in enumerate(PEER_GROUPS)
    ]
    return df.select("*", inline(array(groups))).filter(
        forall("shared_traits", isnotnull)
    )


def _compute_peer_medians(histogram: DataFrame) -> DataFrame:
    """Compute the ``median`` of each peer group with enough examples, given row counts by features and ``aboard``."""
    counts = (
        _explode_peer_groups(histogram)
        .groupBy(*PEER_KEY, "min_examples", "aboard")
        .agg(*known_sums("count"))
    )
    groups = with_histogram_median(counts, PEER_KEY, "aboard", "median").groupBy(
        *PEER_KEY, "min_examples", "median"
    )
    return (
        groups.agg(*known_sums("count"))
        .filter(col("count") >= col("min_examples"))
        .select(*PEER_KEY, "median")
    )


def aboard_estimates(crashes: DataFrame) -> DataFrame:
    """Estimate ``aboard`` for crashes where it is missing or invalid, and for the holdout set.

    The estimate is the median of the most specific peer group with enough examples. The median minimizes
    absolute error and is robust to data entry errors in the training set. It is computed once per
    feature combination, so the crash rows need only a single join.
    """
    valid_aboard = when(col("aboard") > 0, col("aboard"))
    split = (
        when(valid_aboard.isNull(), "missing")
        .when(is_holdout(), "holdout")
        .otherwise("training")
    )
    featurized = crashes.withColumns(
        {"family": model_family(), "business": line_of_business()}
    )
    dataset = pin(
        featurized.select(
            "report_id",
            split.alias("role"),
            valid_aboard.alias("aboard"),
            *PEER_FEATURES
        )
    )
    scoring_set = dataset.filter(col("role") != "training")

    medians = _compute_peer_medians(
        dataset.filter(col("role") == "training")
        .groupBy(*PEER_FEATURES, "aboard")
        .count()
    )
    candidates = lookup_join(
        _explode_peer_groups(scoring_set.select(*PEER_FEATURES).distinct()),
        medians,
        PEER_KEY,
    )
    selected_medians = pin(
        candidates.groupBy(*PEER_FEATURES).agg(
            min_by("median", "breadth").alias("median")
        )
    )
    estimates = skew_aware_join(
        scoring_set,
        (selected_medians, PEER_FEATURES),
        spread_by="report_id",
        how="left",
    )
    return estimates.select(
        "report_id", "role", "aboard", coalesce("median", lit(1.0)).alias("estimate")
    )


def estimate_missing_aboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts of people aboard and log the mean absolute error on the holdout set."""
    estimates = pin(aboard_estimates(read_crashes(spark, data_dir)))
    mae, n_holdout = estimates.agg(
        avg(F.abs(col("estimate") - col("aboard"))), count("aboard")
    ).first()
    log.info("Mean absolute error over %d holdout crashes: %s", n_holdout, mae)
    return estimates
