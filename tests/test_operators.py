"""Tests comparing generic operators with brute-force results on skewed data (one key has a third of the rows)."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from crashlake.operators.components import connected_components
from crashlake.operators.controls import CountMismatch, check_same_counts
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.medians import exact_median, with_histogram_median
from crashlake.operators.ordered import (
    lead,
    max_before,
    row_number,
    lag,
    scan_groups,
    sum_after,
    sum_before,
)
from crashlake.operators.prefilter import split_by_bloom_filter
from crashlake.operators.sampling import stratified_sample
from crashlake.operators.surrogate_keys import with_surrogate_key
from crashlake.operators.top import top_n_per_group, filter_newer_rows
from tests.support import (
    bag,
    brute_force_components,
    final_plan,
    df_from_columns,
    collect_tuples,
)

N_ROWS = 3_000


def skewed_rows(spark):
    rng = random.Random(0)
    return df_from_columns(
        spark,
        id=rng.sample(range(N_ROWS), N_ROWS),
        group=[
            "hot" if i % 3 == 0 else rng.choice([None, "", *"abcdefgxyz"])
            for i in range(N_ROWS)
        ],
        value=[
            None if rng.random() < 0.3 else rng.randint(-50, 500) for _ in range(N_ROWS)
        ],
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition. Keeps all columns so the optimiser prunes no step."""
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["group"], []])
def test_scan_groups_matches_window_functions(any_spark, keys):
    df = skewed_rows(any_spark)
    actual_df = scan_groups(
        df,
        keys,
        ["id"],
        place=row_number(),
        before=sum_before("value"),
        after=sum_after("value"),
        record=max_before("value"),
        last=lag("value"),
        next=lead("value"),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        zeroifnull(F.sum("value").over(preceding_window)),
        zeroifnull(
            F.sum("value").over(window.rowsBetween(1, Window.unboundedFollowing))
        ),
        F.max("value").over(preceding_window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert bag(actual_df) == bag(expected_df)


def test_scan_groups_spreads_hot_key_across_partitions(wide_spark):
    assert (
        largest_task_share(
            scan_groups(skewed_rows(wide_spark), ["group"], ["id"], place=row_number())
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_joins_are_null_safe_and_do_not_duplicate_rows(any_spark, how):
    names = {"hot": "Hot", None: "Unknown", "a": "A", "absent": "Unused"}
    df = skewed_rows(any_spark)
    lookup_df = df_from_columns(any_spark, group=names, name=names.values())
    expected = Counter(
        (*row, names.get(row[1]))
        for row in collect_tuples(df)
        if how == "left" or row[1] in names
    )
    assert bag(lookup_join(df, lookup_df, ["group"], how)) == expected
    assert (
        bag(skew_aware_join(df, (lookup_df, ["group"]), spread_by="id", how=how))
        == expected
    )


def test_skew_aware_join_spreads_hot_key_without_broadcast(wide_spark):
    df = skewed_rows(wide_spark).repartition(2)
    lookup_df = df_from_columns(wide_spark, group=["hot"], name=["Hot"])
    assert largest_task_share(lookup_join(df, lookup_df, ["group"], "left")) >= 1 / 3
    assert (
        largest_task_share(
            skew_aware_join(df, (lookup_df, ["group"]), spread_by="id", how="left")
        )
        < 0.2
    )


def test_medians_are_exact(any_spark):
    df = skewed_rows(any_spark)
    values_by_group = defaultdict(list)
    for _, group, value in collect_tuples(df.dropna(subset="value")):
        values_by_group[group].append(value)
    expected = {
        group: statistics.median(values) for group, values in values_by_group.items()
    }
    assert (
        dict(collect_tuples(exact_median(df, ["group"], "value", "median"))) == expected
    )
    histogram_df = df.dropna(subset="value").groupBy("group", "value").count()
    medians_df = with_histogram_median(histogram_df, ["group"], "value", "median")
    assert dict(collect_tuples(medians_df.select("group", "median"))) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = {(node, node + 1) for node in range(300)} | {
        (400, node) for node in range(400, 600)
    }
    edges |= {
        (rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)
    } | {(2000, 2000)}
    src_nodes, dst_nodes = zip(*edges)
    labels = dict(
        collect_tuples(
            connected_components(df_from_columns(spark, a=src_nodes, b=dst_nodes))
        )
    )

    nodes = {node for a, b in edges if a != b for node in (a, b)}
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected
    assert all(label in expected[node] for node, label in labels.items())


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = skewed_rows(spark)
    top_df = top_n_per_group(df, ["group"], ["id"], 2)
    hot_ids = sorted(
        row_id for row_id, group, _ in collect_tuples(df) if group == "hot"
    )
    assert dict(
        collect_tuples(top_df.filter("group = 'hot'").select("position", "id"))
    ) == {1: hot_ids[0], 2: hot_ids[1]}
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_filter_newer_rows_keeps_strictly_newer_rows_and_new_keys(spark):
    incoming_df = df_from_columns(spark, key=["a", "a", "a", "new"], time=[1, 2, 3, 0])
    existing_df = df_from_columns(spark, key=["a", "a"], time=[0, 2])
    assert sorted(
        collect_tuples(filter_newer_rows(incoming_df, existing_df, ["key"], ["time"]))
    ) == [("a", 3), ("new", 0)]


def test_surrogate_keys_are_contiguous_and_ordered_by_natural_key(contrary_spark):
    keyed_df = with_surrogate_key(
        skewed_rows(contrary_spark).select("id"), "key", after=2**40
    )
    assert dict(collect_tuples(keyed_df)) == {
        row_id: 2**40 + row_id + 1 for row_id in range(N_ROWS)
    }


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    df = skewed_rows(spark)
    sample = collect_tuples(stratified_sample(df, ["group"], "id", one_in=7, seed=1))
    stratum_sizes = Counter(group for _, group, _ in collect_tuples(df))
    assert Counter(row[1] for row in sample) == {
        group: math.ceil(size / 7) for group, size in stratum_sizes.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(N_ROWS)
    assert set(
        collect_tuples(stratified_sample(df.repartition(5), ["group"], "id", 7, seed=1))
    ) == set(sample)
    assert set(
        collect_tuples(stratified_sample(df, ["group"], "id", 7, seed=2))
    ) != set(sample)


def test_stratified_sample_is_uniform_across_id_ranges(spark):
    df = spark.range(400_000).withColumn("stratum", lit(1))
    decile_counts = Counter(
        row[0] // 40_000
        for row in collect_tuples(stratified_sample(df, ["stratum"], "id", 100, seed=0))
    )
    assert decile_counts.total() == 4_000
    assert all(abs(decile_counts[decile] - 400) < 80 for decile in range(10))


def test_check_same_counts_detects_per_group_mismatch(spark):
    source_df = df_from_columns(spark, year=[1990, None, None])
    target_df = df_from_columns(spark, year=[1990, 1990, None])
    check_same_counts(source_df, target_df)
    with pytest.raises(CountMismatch):
        check_same_counts(source_df, target_df, ["year"])


@pytest.mark.parametrize(
    "n_words, most_in_vain", [(1, N_ROWS), (64, N_ROWS // 20), (4_096, 3)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    any_spark, n_words, most_in_vain
):
    probe_ids = [None, None, 10, 10, 2**63 - 1, *range(-1_000, N_ROWS - 1_000)]
    build_ids = [None, 10, *range(-1_000, N_ROWS - 1_000, 10)]
    build_df = df_from_columns(any_spark, id=build_ids).select(col("id").cast("int"))
    candidates, unmatched = map(
        bag,
        split_by_bloom_filter(
            df_from_columns(any_spark, id=probe_ids), build_df, "id", n_words
        ),
    )
    assert candidates + unmatched == Counter(zip(probe_ids))
    assert unmatched.keys().isdisjoint(zip(build_ids))
    assert (
        len(candidates.keys() - set(zip(build_ids))) <= most_in_vain
    )  # Upper bound on false positives.
