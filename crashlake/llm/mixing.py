"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in random order, reshuffled for each epoch. A document's virtual
finish time is the cumulative token count of its queue, including itself, divided by the source's weight.
When sorted by finish time, every prefix of the mix contains the sources in proportion to their weights, so the
mix is simply truncated at the token budget. An exhausted source's share is redistributed to the others.

Both cumulative sums, per source and global, are computed over sorted range partitions, so each task processes
only its own partition even if one source has most of the rows. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from crashlake.llm.rows import PACKED_COLUMNS, ROW_STRUCT, pack_columns, text_or_empty
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.ordered import row_number, scan_groups, sum_after, sum_before
from crashlake.scratch import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOC_KEY = ["doc_id", "digest"]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ranked = scan_groups(
        pin(docs.select("source").distinct()),
        [],
        [isnull("source"), "source"],
        rank=row_number(),
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``, as materialized tables of ids and sizes."""

    sizes: DataFrame  # one row per input row
    sources: DataFrame  # source, weight, source_size, target
    schedule: DataFrame  # one row per document and epoch within the budget

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``epochs`` per input row.

        ``target`` is the source's share of the budget, and ``taken`` is the row's total token count in the mix.
        """
        epoch_counts = self.schedule.groupBy(_DOC_KEY).agg(count("*").alias("epochs"))
        joined = lookup_join(
            skew_aware_join(self.sizes, (self.sources, ["source"]), spread_by="doc_id"),
            epoch_counts,
            _DOC_KEY,
            "left",
        )
        epochs = zeroifnull("epochs")
        sampled_tokens = (epochs * col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "source",
            epochs.alias("epochs"),
        )

    def documents(self, docs: DataFrame, numbered: bool = True) -> DataFrame:
        """Return the scheduled ``docs``, with one row per occurrence in the mix.

        If ``numbered``, add ``epoch`` (0-based) and ``mix_position`` (1-based), replacing columns of the same name.
        """
        added_columns = ["epoch", "mix_position"] if numbered else []
        occurrences = self.schedule.groupBy(_DOC_KEY).agg(
            collect_list(struct("epoch", "mix_position")).alias("uses")
        )
        packed_docs = docs.select(
            "doc_id", _content_hash(), pack_columns(docs, replaced=added_columns)
        )
        return (
            lookup_join(packed_docs, occurrences, _DOC_KEY)
            .select(ROW_STRUCT, inline("uses"))
            .select(PACKED_COLUMNS, *added_columns)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    token_count: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``docs`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    The budget is ``budget_share`` times the total token count and is never exceeded. No document is used more
    than ``max_epochs`` times or repeated before its source completes an epoch. ``token_count`` gives a document's
    size and defaults to its word count. The mix is deterministic for a given seed, regardless of row order.

    Null is treated as a regular source. Sources without a positive weight are excluded, and weights of duplicate
    sources are summed. Null or blank text has size 0. Rows with the same id, source and text are scheduled
    together and all count. Ties in finish time are broken by the shuffled order. Empty input gives an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative."
        )
    token_count = (
        word_count() if token_count is None else zeroifnull(token_count).cast("bigint")
    )
    sizes = pin(
        docs.select("doc_id", _content_hash(), "source", token_count.alias("size"))
    )
    doc_tokens = sizes.groupBy(*_DOC_KEY, "source").agg(F.sum("size").alias("tokens"))
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = pin(
        lookup_join(
            source_sizes, weights.filter(col("weight") > 0), ["source"], "left"
        ).fillna({"weight": 0.0})
    )

    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * max_epochs
    target = least(
        capacity.cast("double"),
        col("weight") * _compute_budget_exhaustion_time(sources, capacity, budget),
    )
    return MixPlan(
        sizes,
        sources.withColumn("target", target),
        _build_schedule(doc_tokens, sources, budget, max_epochs, seed),
    )


def _content_hash() -> Column:
    return xxhash64(isnull("source"), "source", "text").alias("digest")


def _compute_budget_exhaustion_time(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Compute the virtual time at which the budget is exhausted, treating documents as divisible.

    For each source, assuming that all preceding sources are exhausted gives a lower bound on that time.
    The bound is exact where the assumption holds, so the result is the maximum bound.
    """
    by_exhaustion_time = scan_groups(
        sources.filter(col("weight") > 0),
        [],
        [capacity / col("weight"), "source"],
        spent=sum_before(capacity),
        later_weight=sum_after("weight"),
    )
    lower_bound = (lit(float(budget)) - col("spent")) / (
        col("weight") + col("later_weight")
    )
    return by_exhaustion_time.agg(F.max(lower_bound)).first()[0] or 0.0


def _build_schedule(
    doc_tokens: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    active_sources = sources.filter(col("weight") > 0).select("source", "weight")
    doc_epochs = (
        skew_aware_join(doc_tokens, (active_sources, ["source"]), spread_by="doc_id")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", *_DOC_KEY))
    )
    sort_keys = ["epoch", "draw", *_DOC_KEY]
    queues = scan_groups(doc_epochs, ["source"], sort_keys, ahead=sum_before("tokens"))
    finish_times = queues.select(
        *sort_keys,
        "tokens",
        ((col("ahead") + col("tokens")) / col("weight")).alias("finish")
    )
    schedule = scan_groups(
        finish_times,
        [],
        ["finish", *sort_keys],
        spent=sum_before("tokens"),
        mix_position=row_number(),
    )
    return schedule.filter(col("spent") + col("tokens") <= budget).select(
        *_DOC_KEY, "epoch", "mix_position"
    )
