"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from crashlake.operators.lookup import lookup_join
from crashlake.scratch import pin

BIN_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, one_in: int, seed: int
) -> DataFrame:
    """Sample one in ``one_in`` rows, rounded up, from each stratum, adding ``stratum_size`` and ``weight``.

    Selects the rows with the lowest hashes of their unique ``row_id``, so the sample is deterministic.
    To avoid sorting whole strata, row counts per hash range identify the bins that contribute to the
    sample, and only those bins are sorted, each independently.
    """
    id_hash = xxhash64(lit(seed), row_id)
    binned = df.withColumn("_bin", shiftright(id_hash, 64 - BIN_BITS))
    by_stratum = Window.partitionBy(*strata)
    bins = pin(
        binned.groupBy(*strata, "_bin")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(by_stratum.orderBy("_bin")) - col("_rows")
        )
        .withColumn("stratum_size", F.sum("_rows").over(by_stratum))
        .withColumn("_quota", ceil(col("stratum_size") / one_in))
        .filter(col("_before") < col("_quota"))
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*strata, "_bin").orderBy(id_hash, row_id)
    )
    candidates = lookup_join(binned, bins, [*strata, "_bin"]).withColumn("_place", rank)
    sampled = candidates.filter(col("_place") <= col("_quota"))
    return sampled.select(
        *df.columns,
        "stratum_size",
        (col("stratum_size") / col("_quota")).alias("weight")
    )
