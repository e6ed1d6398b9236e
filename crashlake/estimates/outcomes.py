"""Crash outcome classifiers. Fatality counts are excluded from the features to avoid target leakage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    floor,
    isnull,
    lit,
    log2,
    when,
)

from crashlake.estimates.traits import is_holdout, line_of_business, tokenize
from crashlake.functions.derived import SEVERITIES, has_plausible_counts
from crashlake.functions.parsing import parse_hour
from crashlake.operators.classifier import predict_class_probabilities
from crashlake.warehouse.curation import plausible, read_crashes

ERA_BOUNDARIES = (1940, 1960, 1980)

# With at most this many people aboard, the exact count determines which fatality rates are possible.
SMALL_FLIGHT_THRESHOLD = 4


def _build_feature_tags() -> Column:
    """Build categorical feature tags for flight size, era, time of day, location, manufacturer and operator type."""
    aboard = when(col("aboard") > 0, col("aboard"))
    features = {
        "size": floor(log2(aboard) * 2),
        "size_class": floor(log2(aboard) / 2),
        "few": when(aboard <= SMALL_FLIGHT_THRESHOLD, aboard),
        "watch": floor(parse_hour("time") / 6),
        "at_sea": isnull("country"),
        "maker": col("aircraft_maker"),
        "business": line_of_business(),
        # Use step indicators rather than bins so that years beyond the training data keep the latest era's effect.
        **{f"since_{year}": col("year") >= year for year in ERA_BOUNDARIES},
    }
    return array(
        [
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def survival_chances(crashes: DataFrame, first_scored_year: int = 2000) -> DataFrame:
    """Predict the probability of any survivor for crashes from ``first_scored_year`` on, training on earlier ones.

    The features have low cardinality, so training iterates over aggregated counts rather than individual crashes.
    """
    dataset = plausible(crashes).withColumns(
        {"tags": _build_feature_tags(), "had_survivors": col("survivors") > 0}
    )
    label = col("had_survivors").cast("int").alias("label")
    training_set = (
        dataset.filter(col("year") < first_scored_year).groupBy(label, "tags").count()
    )
    predictions = predict_class_probabilities(
        training_set, dataset.filter(col("year") >= first_scored_year), n_classes=2
    )
    return predictions.select(
        "report_id", "had_survivors", col("probabilities")[1].alias("probability")
    )


def survivor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on crashes before 2000 and predict the probability of at least one survivor for the rest."""
    return survival_chances(read_crashes(spark, data_dir))


def severity_chances(crashes: DataFrame) -> DataFrame:
    """Predict severity probabilities from features and narratives for null-fatality rows and the holdout set."""
    split = (
        when(isnull("fatalities"), "unknown")
        .when(has_plausible_counts() & is_holdout(), "holdout")
        .when(has_plausible_counts(), "training")
    )
    dataset = crashes.withColumns(
        {"tags": concat(_build_feature_tags(), tokenize("summary")), "role": split}
    )
    label = array_position(lit(list(SEVERITIES)), col("crash_severity")) - 1
    training_set = dataset.filter(col("role") == "training").withColumns(
        {"label": label, "count": lit(1)}
    )
    predictions = predict_class_probabilities(
        training_set, dataset.filter(col("role") != "training"), len(SEVERITIES)
    )
    return predictions.select(
        "report_id",
        "role",
        when(col("role") == "holdout", col("crash_severity")).alias("true_severity"),
        *[
            col("probabilities")[index].alias(f"p_{name.lower()}")
            for index, name in enumerate(SEVERITIES)
        ],
    )


def estimate_unknown_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the severity of crashes with unknown fatalities, which curation defaults to "High"."""
    return severity_chances(read_crashes(spark, data_dir))
