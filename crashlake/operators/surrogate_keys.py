"""Surrogate keys for dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crashlake.operators.ordered import row_number, scan_groups


def with_surrogate_key(
    members: DataFrame, key_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at ``after`` + 1 to distinct ``members``, ordered by all their columns.

    Keys are deterministic for the same set of members, including across task retries.
    """
    numbered = scan_groups(members, [], members.columns, **{key_column: row_number()})
    return numbered.withColumn(key_column, col(key_column) + after)
