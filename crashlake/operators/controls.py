"""Row count reconciliation for validating rewritten data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


class CountMismatch(RuntimeError):
    """Raised when the row count of the written output differs from its source."""


def check_same_counts(
    source: DataFrame, target: DataFrame, keys: Sequence[str] = ()
) -> None:
    """Raise ``CountMismatch`` if source and target row counts differ, per group of ``keys`` if given."""
    signed = target.select(*keys, lit(1).alias("sign")).unionByName(
        source.select(*keys, lit(-1).alias("sign"))
    )
    mismatch = (
        signed.groupBy(*keys)
        .agg(F.sum("sign").alias("surplus_rows"))
        .filter(col("surplus_rows") != 0)
        .first()
    )
    if mismatch:
        raise CountMismatch(
            f"The stored rows do not add up to their source: {mismatch.asDict()}"
        )
