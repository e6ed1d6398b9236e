"""Prefilter join input with a Bloom filter to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# Maximum number of 64-bit words to broadcast. Gives a 2% false positive rate at 7 million ids.
BLOOM_FILTER_WORDS = 2**20
BITS_PER_ID = 3


def split_by_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    id_column: str,
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer id may occur in ``build_side`` and rows whose id definitely does not.

    Every row is in exactly one output, and ``df`` is not shuffled. The candidates still need an exact
    join: a saturated Bloom filter produces more false positives, but never false negatives.
    """
    numeric_id = col(id_column).try_cast("long")
    word_index = pmod(xxhash64(numeric_id), lit(n_words))
    bit_positions = [
        pmod(F.hash(numeric_id, lit(seed)), lit(64)) for seed in range(BITS_PER_ID)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(is_candidate).drop("_word", "_bits"), joined.filter(
        ~is_candidate
    ).drop("_word", "_bits")
