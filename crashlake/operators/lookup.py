"""Null-safe many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from crashlake.functions.basics import ColumnOrName

# Keys with at least this fraction of the rows are salted across all shuffle partitions. At most 100 can qualify.
HOT_SHARE = 0.01

SALT = "_salt"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join ``df`` to ``lookup`` on null-safe ``keys``, leaving skew to adaptive query execution (AQE).

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A plain
    join would reuse the shuffle of the aggregation that produced ``lookup``; null-safe keys force a new one.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    df: DataFrame,
    *tables: tuple[DataFrame, Sequence[str]],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join unaggregated rows to materialised ``(table, join keys)`` pairs with ``lookup_join``, salting hot keys.

    Tables small enough to broadcast are joined directly. For larger ones, a pass over the join keys
    detects hot keys; their rows are salted and the matching table rows are replicated for every salt.
    AQE alone misses skew caused by duplicate rows, because it measures compressed sizes.

    The salt is a hash of ``spread_by``, such as a row id. It must vary within a key and, unlike a
    random number, be deterministic across task retries.
    """
    hot_hashes_by_keys = _hot_key_hashes(
        df, [tuple(keys) for table, keys in tables if not _will_be_broadcast(table)]
    )
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for table, keys in tables:
        if hot_hashes := hot_hashes_by_keys.get(tuple(keys)):
            salts_per_key = when(xxhash64(*keys).isin(hot_hashes), n_salts).otherwise(1)
            salted = df.withColumn(SALT, pmod(F.hash(spread_by), salts_per_key))
            replicated = table.withColumn(
                SALT, explode(sequence(lit(0), salts_per_key - 1))
            )
            df = lookup_join(salted, replicated, [*keys, SALT], how).drop(SALT)
        else:
            df = lookup_join(df, table, keys, how)
    return df


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _hot_key_hashes(
    df: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    """Return all hot key hashes for each key set, using fixed-size sketches. False positives are harmless."""
    if not key_sets:
        return {}
    hashes = df.select(
        [xxhash64(*keys).alias(f"hash_{index}") for index, keys in enumerate(key_sets)]
    )
    return dict(zip(key_sets, hashes.freqItems(hashes.columns, HOT_SHARE).first()))
