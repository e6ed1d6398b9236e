"""Tests that merges into stored tables are order-independent, idempotent and rewrite only affected partitions."""

import pytest

from crashlake.revisions.feed import read_reports_and_feed, apply_revisions
from crashlake.revisions.merge import ReportStore
from crashlake.revisions.operator_dimension import merge_dim_operator
from crashlake.specs import spec_sql
from crashlake.warehouse.incremental import refresh_star
from crashlake.warehouse.models import MARTS, staging_rows
from tests.support import (
    assert_same_table,
    bag,
    parquet_file_mtimes,
    make_input_df,
    report,
    make_revision,
    run_sql,
    collect_tuples,
)

PUBLISHED = [
    report(1, date="01/01/1990", operator="Gone Soon", type="Rare R1"),
    report(2, date="01/01/1991"),
    report(3, date="01/01/1992"),
    report(4, date=None),
]
# Empties the 1990 partition, moves the only 1991 report to a new one, and leaves 1992 and the null partition unchanged.
FEED = [
    make_revision(1, 1, 5, "delete"),
    make_revision(2, 2, 5, date="01/01/1995", operator="Newcomer"),
]


@pytest.fixture
def store(lake):
    report_store = ReportStore(lake)
    report_store.load(make_input_df(lake.spark, "crash_reports", PUBLISHED))
    return report_store


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, lake):
    published_df, feed_df = read_reports_and_feed(spark, odd_dir)
    store = ReportStore(lake)
    store.load(published_df)
    store.merge(feed_df.filter("revision_id % 2 = 0"))
    store.merge(feed_df.filter("revision_id % 2 = 1"))
    mtimes_before = parquet_file_mtimes(store.reports.root)
    assert store.merge(feed_df) == set()
    assert parquet_file_mtimes(store.reports.root) == mtimes_before
    assert_same_table(
        store.reports.read().toArrow(), run_sql(spec_sql("merge_revisions"), odd_dir)
    )


def test_merge_rewrites_only_affected_partitions(spark, store):
    mtimes_before = [
        parquet_file_mtimes(store.reports.folder(year)) for year in (1992, None)
    ]
    assert store.merge(make_input_df(spark, "report_revisions", FEED)) == {
        1990,
        1991,
        1995,
    }
    assert dict(collect_tuples(store.reports.read().select("report_id", "year"))) == {
        2: 1995,
        3: 1992,
        4: None,
    }
    assert [
        parquet_file_mtimes(store.reports.folder(year)) for year in (1992, None)
    ] == mtimes_before


def test_invalid_revisions_are_quarantined_without_duplicates(spark, store):
    invalid_rows = [
        make_revision(7, 1, 1, "UPSERT"),
        make_revision(8, 1, 1, None),
        make_revision(9, 1, 1, revised_at=None),
    ]
    for _ in range(2):
        store.set_aside_unusable(
            make_input_df(spark, "report_revisions", FEED + invalid_rows * 2)
        )
    assert bag(spark.read.parquet(store.unusable_folder).select("revision_id")) == {
        (7,): 1,
        (8,): 1,
        (9,): 1,
    }


def test_incremental_refresh_matches_full_rebuild_and_skips_unchanged_partitions(
    spark, store, lake
):
    refresh_star(store.reports, lake)
    partition_mtimes = parquet_file_mtimes(lake.folder("yearly_fact_crashes/year=1992"))
    store.merge(make_input_df(spark, "report_revisions", FEED))
    star = refresh_star(store.reports, lake)

    staging_df = staging_rows(store.reports.read())
    assert [bag(df) for df in star] == [bag(mart.build(staging_df)) for mart in MARTS]
    assert bag(lake.table("yearly_fact_crashes")) == bag(star.fact)
    assert {operator for _, operator in collect_tuples(star.operators)} == {
        "Blue Airways",
        "Newcomer",
    }
    assert (
        partition_mtimes
        and parquet_file_mtimes(lake.folder("yearly_fact_crashes/year=1992"))
        == partition_mtimes
    )

    lake_mtimes = parquet_file_mtimes(lake.root)
    assert [bag(df) for df in refresh_star(store.reports, lake)] == [
        bag(df) for df in star
    ]
    assert parquet_file_mtimes(lake.root) == lake_mtimes


def test_new_operators_get_higher_surrogate_keys_and_existing_keys_are_stable(
    any_spark, odd_dir, tmp_path
):
    merged = merge_dim_operator(any_spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_table(
        merged.drop_columns("operator_key"),
        run_sql(spec_sql("merged_operator_pairs"), odd_dir),
    )
    keys, is_new = zip(
        *sorted(collect_tuples(merged.select(["operator_key", "is_new"])))
    )
    assert keys == tuple(range(1, len(keys) + 1))
    assert list(is_new) == sorted(is_new) and any(is_new)
    assert bag(merge_dim_operator(any_spark, odd_dir, str(tmp_path))) == bag(merged)


def test_apply_revisions_preserves_duplicates_null_ids_and_columns_not_in_feed(
    any_spark,
):
    unchanged = [
        report(1, summary="Fog"),
        report(1, summary="Fog"),
        report(None),
        report(4),
    ]
    reports = [
        *unchanged,
        report(2, summary="Ice"),
        report(2, summary="Hail"),
        report(3),
    ]
    feed = [
        make_revision(1, 2, 5, operator=None),
        make_revision(2, 2, 4, "delete"),
        make_revision(3, 3, 5, "delete"),
        make_revision(4, 4, 5, "unknown", operator="Ignored"),
        make_revision(5, 5, 5),
        make_revision(6, None, 5, operator="Nameless"),
        make_revision(7, 7, 5, "delete"),
    ]
    updated = [report(2, operator=None, summary=summary) for summary in ("Ice", "Hail")]
    expected = [*unchanged, *updated, report(5), report(None, operator="Nameless")]
    revised_df = apply_revisions(
        make_input_df(any_spark, "crash_reports", reports),
        make_input_df(any_spark, "report_revisions", feed),
    )
    assert_same_table(
        revised_df.toArrow(),
        make_input_df(any_spark, "crash_reports", expected).toArrow(),
    )
