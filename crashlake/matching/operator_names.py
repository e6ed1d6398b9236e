"""Map operator name variants to a canonical spelling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    substr,
    trim,
    when,
)

from crashlake.functions.basics import is_non_empty, most_frequent
from crashlake.operators.components import with_component
from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin
from crashlake.sources.tables import read_table

# For shorter names, an edit distance of 1 is too common to indicate a typo.
MIN_TYPO_LENGTH = 8
DIGEST_LENGTH = 64


def _compact_key(text: Column) -> Column:
    """Replace long strings with their SHA-256 digest to cap key size, as a name has one variant per character."""
    return when(octet_length(text) < DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges between compact keys that connect all distinct ``name`` values at edit distance 1.

    Each name expands to itself and its single-character deletions. Names that match after a deletion at
    the same position differ by a substitution, and a deletion that matches a full name implies an
    insertion, so matches need no verification. A variant is shared by at most one name per position
    and alphabet character, which bounds the window partition size.
    """
    name, position = col("name"), col("gap")
    deletion_variant = concat(left(name, position - 1), substr(name, position + 1))
    variants = (
        names.select(
            name,
            _compact_key(name).alias("a"),
            explode(sequence(lit(0), length(name))).alias("gap"),
        )
        .withColumn("variant", deletion_variant)
        .select("a", "gap", _compact_key(col("variant")).alias("variant"))
    )
    full_name_match = F.min(when(position == 0, col("a"))).over(
        Window.partitionBy("variant")
    )
    substitution_match = F.min("a").over(Window.partitionBy("variant", "gap"))
    return variants.select(
        "a", coalesce(full_name_match, substitution_match).alias("b")
    )


def canonical_spellings(reports: DataFrame) -> DataFrame:
    """Map each operator spelling to the most frequent one in its cluster of case, spacing and typo variants."""
    normalised_name = regexp_replace(trim(lower("operator")), " {2,}", " ")
    report_counts = reports.groupBy("operator").agg(count("*").alias("n_reports"))
    spellings = pin(report_counts.withColumn("name", normalised_name)).filter(
        is_non_empty("name")
    )
    links = one_edit_links(
        spellings.filter(length("name") >= MIN_TYPO_LENGTH).select("name").distinct()
    )
    clustered = with_component(
        spellings.withColumn("name", _compact_key(col("name"))), "name", links
    )
    clusters = clustered.groupBy("component").agg(
        most_frequent("operator", "n_reports").alias("canonical"),
        F.sum("n_reports").alias("group_reports"),
    )
    mapped = skew_aware_join(
        clustered, (pin(clusters), ["component"]), spread_by="operator"
    )
    return mapped.select("operator", "n_reports", "canonical", "group_reports")


def operator_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt and differently cased operator names to one canonical spelling."""
    return canonical_spellings(read_table(spark, data_dir, "crash_reports"))
