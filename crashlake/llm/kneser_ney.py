"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), implemented as joins of count tables.

Symbols are UTF-8 bytes, so no tokenizer is needed and no word is out of vocabulary in any language. Each
n-gram is packed into one integer, last byte least significant, which is a collision-free join key. At most 256
n-grams share a context or a suffix, so no window or join here has a hot key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin

ALPHABET_SIZE = 256
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_ngram_probabilities(
    counts: DataFrame, model_keys: Sequence[str], order: int
) -> DataFrame:
    """Compute the conditional ``probability`` of each ``gram``'s last byte given its context, per model.

    ``counts`` has the non-null ``model_keys`` columns, ``gram`` and ``count``, with one row per model
    and n-gram. Unseen n-grams that need a probability must be included with a count of 0. A model
    with no observations gives a uniform distribution.
    """
    adjusted_counts = pin(_compute_adjusted_counts(counts, model_keys, order))
    discounts = pin(
        adjusted_counts.groupBy(*model_keys, "order").agg(
            _estimate_discounts().alias("discounts")
        )
    )
    terms = _compute_interpolation_terms(
        skew_aware_join(
            adjusted_counts, (discounts, [*model_keys, "order"]), spread_by="gram"
        ),
        model_keys,
    )

    def interpolate(df: DataFrame) -> DataFrame:
        return df.select(
            *model_keys,
            "gram",
            (col("own") + col("backoff") * col("lower")).alias("probability"),
        )

    probabilities = interpolate(
        terms.filter(col("order") == 1).withColumn("lower", lit(1 / ALPHABET_SIZE))
    )
    for n in range(2, order + 1):
        order_terms = terms.filter(col("order") == n).withColumn(
            "suffix", _ngram_suffix(n - 1)
        )
        probabilities = interpolate(
            order_terms.join(
                probabilities.toDF(*model_keys, "suffix", "lower"),
                [*model_keys, "suffix"],
            )
        )
    return probabilities


def _ngram_suffix(n_bytes: int) -> Column:
    return col("gram").bitwiseAND(ALPHABET_SIZE**n_bytes - 1)


def _compute_adjusted_counts(
    counts: DataFrame, model_keys: Sequence[str], order: int
) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    counts_by_order = {order: counts.select(*model_keys, "gram", "count")}
    for n in range(order - 1, 0, -1):
        by_suffix = counts_by_order[n + 1].groupBy(
            *model_keys, _ngram_suffix(n).alias("gram")
        )
        counts_by_order[n] = by_suffix.agg(count_if(col("count") > 0).alias("count"))
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("order", lit(n)) for n, df in counts_by_order.items()],
    )


def _estimate_discounts() -> Column:
    """Return an aggregate that estimates discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = {
        k: k
        - (k + 1)
        * base_discount
        * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    all_valid = reduce(
        and_, [(estimate > 0) & (estimate < k) for k, estimate in estimates.items()]
    )
    return when(all_valid, array(lit(0.0), *estimates.values())).otherwise(
        lit([0.0, *FALLBACK_DISCOUNTS])
    )


def _compute_interpolation_terms(
    adjusted_counts: DataFrame, model_keys: Sequence[str]
) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's lower-order weight (``backoff``)."""
    discount = get("discounts", least("count", lit(3)).cast("int"))
    with_discount = adjusted_counts.select(
        *model_keys, "order", "gram", "count", discount.alias("discount")
    )
    context_window = Window.partitionBy(*model_keys, "order", shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    return with_discount.select(
        *model_keys,
        "order",
        "gram",
        zeroifnull(try_divide(col("count") - col("discount"), context_total)).alias(
            "own"
        ),
        coalesce(
            try_divide(F.sum("discount").over(context_window), context_total), lit(1.0)
        ).alias("backoff"),
    )
