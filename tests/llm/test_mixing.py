"""Tests for source mixing by weighted fair queueing against independently computed targets."""

from collections import Counter

import pytest

from crashlake.llm.mixing import assign_cyclic_weights, plan_mix
from crashlake.llm.queries import plan_production_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    with_clashing_columns,
)
from tests.support import bag, df_from_columns, collect_tuples

DOCUMENTS_BY_SOURCE = {"B": 20, "a": 900, "b": 300, "é": 400, None: 200}
WEIGHTS = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
SOURCES = [source for source, n in DOCUMENTS_BY_SOURCE.items() for _ in range(n)]
ROWS = [
    make_document(doc_id, "word " * (1 + doc_id % 9), source=source)
    for doc_id, source in enumerate(SOURCES)
]


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: (
                2 * sizes[source] if source in capped else per_weight * weights[source]
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    assert (
        dict(collect_tuples(assign_cyclic_weights(documents(spark, ROWS), (5, 2, 1))))
        == WEIGHTS
    )


def test_sources_reach_targets_regardless_of_row_order(spark, contrary_spark):
    report = plan_production_mix(documents(spark, ROWS)).report().toArrow()
    assert bag(report) == bag(
        plan_production_mix(documents(contrary_spark, reversed(ROWS))).report()
    )

    sizes, sampled_sizes = Counter(), Counter()
    for row in report.to_pylist():
        assert row["size"] == 1 + row["doc_id"] % 9 and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(sizes, WEIGHTS)
    assert dict(collect_tuples(report.select(["source", "source_size"]))) == sizes
    assert dict(collect_tuples(report.select(["source", "target"]))) == pytest.approx(
        targets
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=18)
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < 9


def test_every_mix_prefix_follows_weights_and_epochs_are_sequential(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    weights = df_from_columns(
        spark, source=["a", "b", "b", "B", "unknown"], weight=[1.0, 1.0, 1.0, 0.0, 9.0]
    )
    mixed = (
        plan_mix(docs, weights, budget_share=0.45, max_epochs=3)
        .documents(docs)
        .toPandas()
    )
    mixed = mixed.sort_values("mix_position")
    assert list(mixed.mix_position) == list(range(1, len(mixed) + 1))
    assert set(mixed.source) == {"a", "b"} and set(mixed["digest"]) == {"mine"}
    imbalance = (
        mixed.text.str.count("word") * mixed.source.map({"a": 1, "b": -0.5})
    ).cumsum()
    assert imbalance.abs().max() <= 9
    assert list(mixed[mixed.source == "b"].epoch[:301]) == [0] * 300 + [1]


def test_edge_case_rows_are_reported_and_large_budget_selects_all(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]), budget_share=5, max_epochs=2)
    sizes = [
        (row["doc_id"], len((row["text"] or "").encode().split()))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert bag(mix.report().select("doc_id", "size", "taken")) == Counter(
        (i, n, 2 * n) for i, n in sizes
    )
    assert bag(mix.documents(docs, numbered=False)) == bag(docs.union(docs))
