"""Keyword analysis of crash narratives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from crashlake.functions.basics import is_non_empty, known_sum
from crashlake.warehouse.curation import read_crashes

CAUSE_TERMS = (
    "weather",
    "fog",
    "engine",
    "fire",
    "fuel",
    "ice",
    "stall",
    "fatigue",
    "collision",
)


def count_term_mentions(
    crashes: DataFrame, terms: Sequence[str] = CAUSE_TERMS
) -> DataFrame:
    """Count the narratives that contain each term per decade, using case-insensitive whole-word matching.

    All terms are matched in a single pass over each narrative and counted in the same aggregation,
    which avoids exploding rows before aggregating.
    """
    if not terms or not all(term.isascii() and term.isalpha() for term in terms):
        raise ValueError(f"Terms must be words of ASCII letters: {terms}")
    terms_pattern = f"(?i)(?<![a-z])({'|'.join(terms)})(?![a-z])"
    matched_terms = transform(
        regexp_extract_all("summary", lit(terms_pattern)), lambda word: lower(word)
    )
    narrative_terms = crashes.filter(is_non_empty("summary")).select(
        "decade", "fatalities", matched_terms.alias("found")
    )

    def build_term_stats(term: str):
        is_mentioned = array_contains("found", term.lower())
        return struct(
            lit(term).alias("term"),
            count_if(is_mentioned).alias("n_crashes"),
            (count_if(is_mentioned) / count("*")).alias("share"),
            known_sum(when(is_mentioned, col("fatalities"))).alias("fatalities"),
        )

    per_decade = narrative_terms.groupBy("decade").agg(
        array([build_term_stats(term) for term in terms]).alias("terms")
    )
    return per_decade.select("decade", inline("terms"))


def cause_words_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often crash narratives mention common causes in each decade."""
    return count_term_mentions(read_crashes(spark, data_dir))
