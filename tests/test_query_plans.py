"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from crashlake.jobs import JOBS
from crashlake.quality.profiling import count_by_value_key
from crashlake.revisions.feed import read_reports_and_feed, apply_revisions
from crashlake.sources.tables import read_table
from crashlake.warehouse.curation import curated_store, store_curated
from crashlake.warehouse.deliveries import curate_deliveries, unloadable_landings
from crashlake.warehouse.models import (
    DIMENSIONS,
    FACT,
    fact_rows,
    read_staging_rows,
    staging_rows,
)
from tests.support import final_plan, report, make_revision, write_tables


def columns_read(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_fact_build_parses_once_without_shuffle_or_python_udfs(spark, small_dir):
    plan = final_plan(fact_rows(read_staging_rows(spark, small_dir)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("RLIKE(date#") == 1
    assert columns_read(plan) == [
        {"date", "location", "operator", "type", "aboard", "fatalities", "ground"}
    ]


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimensions_deduplicate_before_single_shuffle(spark, small_dir, dimension):
    plan = final_plan(dimension.build(read_staging_rows(spark, small_dir)))
    assert re.findall("HashAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "aboard" not in plan


def test_min_year_prunes_partitions(spark, odd_dir, lake):
    store_curated(read_table(spark, odd_dir, "crash_reports"), lake)
    plan = final_plan(staging_rows(curated_store(lake).read(), min_year=2008))
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2008", plan)


@pytest.mark.parametrize("name", ["full_refresh", "build_models_since_year"])
def test_year_filter_prunes_refreshed_fact_partitions(spark, odd_dir, lake, name):
    JOBS[name](spark, odd_dir, lake.root)
    for fact_df in (FACT.read(lake), lake.table(FACT.name)):
        assert not fact_df.filter("year = 2009").isEmpty()
        assert re.search(
            r"PartitionFilters: \[[^\]]*year#\d+ = 2009",
            final_plan(fact_df.filter("year = 2009")),
        )


@pytest.mark.parametrize(
    "name, needed",
    [
        ("yearly_crash_trend", {"date", "fatalities", "ground"}),
        ("top_types_per_decade", {"date", "type"}),
        ("cause_words_by_decade", {"date", "fatalities", "summary"}),
        ("operator_trailing_toll", {"date", "operator", "fatalities"}),
        (
            "partition_inventory",
            {"object_key", "size_bytes", "modified_at", "num_rows"},
        ),
    ],
)
def test_reports_scan_once_with_column_pruning(spark, small_dir, name, needed):
    assert columns_read(final_plan(JOBS[name](spark, small_dir))) == [needed]


@pytest.mark.parametrize(
    "name", ["validate_landed_files", "misplaced_archive_rows", "recover_report_dates"]
)
def test_row_level_checks_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in final_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["reconcile_partitions", "column_contract_diff", "restated_yearly_totals"]
)
def test_prefix_and_range_joins_avoid_nested_loop_and_cartesian_plans(
    spark, small_dir, name
):
    assert not re.search(
        "NestedLoop|Cartesian", final_plan(JOBS[name](spark, small_dir))
    )


def shuffled_columns(df):
    """Return the input column names of all Exchange nodes in the plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan))
        )
    )


def test_deliveries_are_ranked_and_parsed_without_shuffling_csv_text(
    any_spark, small_dir
):
    files_df = read_table(any_spark, small_dir, "landed_files")
    for df in (curate_deliveries(files_df), unloadable_landings(files_df)):
        assert "file_name" in shuffled_columns(df) and not {
            "csv_text",
            "record",
        } & shuffled_columns(df)


def test_value_counts_and_top_values_do_not_shuffle_text(spark, small_dir):
    unpivoted_df = read_table(spark, small_dir, "crash_reports").unpivot(
        [], ["summary"], "column_name", "value"
    )
    assert shuffled_columns(count_by_value_key(unpivoted_df)) == {
        "column_name",
        "stand_in",
        "length",
        "count",
    }
    assert not {"summary", "value"} & shuffled_columns(
        JOBS["profile_raw_columns"](spark, small_dir)
    )


def test_apply_revisions_does_not_shuffle_unrevised_reports(
    wide_spark, tmp_path, capsys
):
    feed = [make_revision(i, 100 * i, day=1) for i in range(20)]
    data_dir = write_tables(
        tmp_path, crash_reports=map(report, range(2_000)), report_revisions=feed
    )
    revised_df = apply_revisions(*read_reports_and_feed(wide_spark, data_dir))
    assert len(revised_df.collect()) == 2_000
    revised_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == len(feed)
