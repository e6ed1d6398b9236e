"""Coarse-grained crash features that generalise better than the raw text they are derived from."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
)

from crashlake.functions.basics import ColumnOrName, null_if_empty

HOLDOUT_MODULUS = 5


def is_holdout() -> Column:
    """Return whether a report is in the deterministic 20% holdout set, used for evaluation and never for training."""
    return col("report_id") % HOLDOUT_MODULUS == 0


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase words. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}++"), 0)


def model_family() -> Column:
    """Truncate the aircraft type after its model number, normalising case and punctuation so that variants match."""
    family = regexp_extract(lower("type"), r"\A\D*\d*", 0)
    return null_if_empty(regexp_replace(family, r"[^\p{L}\d]+", ""))


def line_of_business() -> Column:
    """Return the last word of the operator's name, such as "cargo", "airways" or "club"."""
    return null_if_empty(substring_index(trim(lower("operator")), " ", -1))
