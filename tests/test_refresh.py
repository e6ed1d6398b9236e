"""Tests for full refreshes: reruns, mid-run failures and resuming."""

import csv
import gzip
import io
from dataclasses import replace

import pytest
from pyarrow import parquet

from crashlake.plans.refresh import (
    full_refresh,
    refresh_progress,
    resumable_refresh,
    resumable_stages,
)
from crashlake.plans.releases import ReleaseManager
from crashlake.plans.stages import StageFailed
from crashlake.plans.steps import publish_release, roll_back_release
from crashlake.quality.quarantine import validate_and_store_reports
from crashlake.sources.filesystem import exists
from crashlake.sources.tables import read_table
from crashlake.specs import spec_sql
from crashlake.warehouse.catalog_table import curated_table
from crashlake.warehouse.curation import (
    curate_reports,
    curated_store,
    read_year_partition,
)
from crashlake.warehouse.keyed_star import keyed_fact
from crashlake.warehouse.landing import (
    land_raw_csv,
    landing_folder,
    read_landed_reports,
)
from crashlake.warehouse.models import (
    DIM_DATE,
    FACT,
    MARTS,
    STAGING,
    build_models_since_year,
    fact_crashes,
)
from tests.support import (
    arrow_table,
    assert_same_table,
    bag,
    parquet_file_mtimes,
    make_input_df,
    local_path,
    report,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def damaged_dir(tmp_path):
    reports_dir = tmp_path / "damaged/crash_reports.parquet"
    reports_dir.mkdir(parents=True)
    parquet.write_table(
        arrow_table("crash_reports", [report(1)]), reports_dir / "sound.parquet"
    )
    (reports_dir / "damaged.parquet").write_text("made up for the test: not Parquet")
    return str(reports_dir.parent)


def test_refresh_reports_failed_stage_and_skips_downstream_stages(
    spark, lake, tmp_path
):
    with pytest.raises(StageFailed, match="'raw'"):
        full_refresh(spark, str(tmp_path / "no-such-input"), lake.root)
    assert not exists(spark, lake.folder("curated"))


def test_resumed_refresh_keeps_completed_layers_and_replaces_partial_output(
    spark, odd_dir, lake
):
    def fail_after_partial_write():
        with lake.editions(FACT.name).replacement() as output_dir:
            FACT.build(STAGING.read(lake)).limit(3).write.parquet(output_dir)
            raise OSError("made up for the test")

    stages = resumable_stages(odd_dir, lake)
    failing_stages = [
        (
            replace(stage, write=fail_after_partial_write)
            if stage.layer == "fact"
            else stage
        )
        for stage in stages
    ]
    with pytest.raises(StageFailed, match="'fact'"):
        refresh_progress(lake, "monday").run_remaining(failing_stages)
    mtimes_before = [
        parquet_file_mtimes(lake.folder(name)) for name in ("curated", STAGING.name)
    ]

    layers_df = resumable_refresh(spark, odd_dir, lake.root, "monday")
    assert [attempt for _, attempt, _ in collect_tuples(layers_df)] == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert [
        parquet_file_mtimes(lake.folder(name)) for name in ("curated", STAGING.name)
    ] == mtimes_before
    assert_same_table(FACT.read(lake).toArrow(), run_sql(spec_sql(FACT.name), odd_dir))
    assert refresh_progress(lake, "tuesday").completed() == {}


def test_year_before_1000_loads_into_fact_via_catalog(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "early", crash_reports=[report(1, date="01/01/0999"), report(2)]
    )
    full_refresh(spark, data_dir, lake.root)
    assert exists(spark, lake.folder("curated/year=0999"))
    assert curated_table(lake).registered_years() == [999, 1990]
    assert bag(FACT.read(lake)) == bag(fact_crashes(spark, data_dir))
    assert collect_tuples(
        read_year_partition(spark, data_dir, year=999).select("year")
    ) == [(999,)]


@pytest.mark.parametrize(
    "job, read",
    [
        (land_raw_csv, read_landed_reports),
        (curate_reports, lambda lake: curated_store(lake).read()),
        (fact_crashes, FACT.read),
        (fact_crashes, lambda lake: lake.table(FACT.name)),
    ],
)
def test_failed_rebuild_preserves_last_successful_output(
    spark, odd_dir, damaged_dir, lake, job, read
):
    job(spark, odd_dir, lake.root)
    expected = bag(job(spark, odd_dir, lake.root))
    with pytest.raises(Exception, match="damaged.parquet"):
        job(spark, damaged_dir, lake.root)
    assert bag(read(lake)) == expected


def test_release_is_atomic_and_can_be_rolled_back(
    spark, odd_dir, damaged_dir, lake, tmp_path
):
    def publish(data_dir, edition):
        return bag(
            publish_release(
                spark, f"{data_dir}/crash_reports.parquet", lake.root, edition
            )
        )

    first_totals = publish(odd_dir, 1)
    mtimes_before = parquet_file_mtimes(lake.folder("releases/1"))
    with pytest.raises(StageFailed, match="'raw'"):
        publish(damaged_dir, 2)
    assert bag(ReleaseManager(lake).in_force().totals()) == first_totals

    second_totals = publish(
        write_tables(
            tmp_path / "newer", crash_reports=[report(1), report(2, date="?")]
        ),
        2,
    )
    dimension_totals = {(model.name, 2, 1, None) for model in MARTS[1:]}
    assert second_totals.keys() == {
        ("raw", 2, 2, None),
        ("fact", 2, 1, 10),
        *dimension_totals,
    }
    assert bag(roll_back_release(spark, lake.root)) == first_totals
    assert parquet_file_mtimes(lake.folder("releases/1")) == mtimes_before
    with pytest.raises(ValueError, match="precedes release 1"):
        roll_back_release(spark, lake.root)


def fail_fact_stage(release_manager, reports_df, edition):
    release = release_manager.begin(edition)

    def fail_after_partial_write():
        with release.lake.editions(FACT.name).replacement() as output_dir:
            FACT.build(STAGING.read(release.lake)).limit(1).write.parquet(output_dir)
            raise OSError("made up for the test")

    stages = release.stages(reports_df)
    failing_stages = [
        (
            replace(stage, write=fail_after_partial_write)
            if stage.layer == "fact"
            else stage
        )
        for stage in stages
    ]
    with pytest.raises(StageFailed, match="'fact'"):
        release_manager.complete(release, failing_stages)
    return release


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            report(1),
            report(1),
            report(None, operator=None),
            report(2, date="?"),
            report(3, type=""),
        ],
    ],
)
def test_resumed_release_writes_only_incomplete_layer_and_matches_full_build(
    spark, lake, rows
):
    def read_layers(release):
        return [bag(stage.read()) for stage in release.stages()]

    def list_part_files(release):
        return set(local_path(release.lake.root).rglob("part-*"))

    reports_df = make_input_df(spark, "crash_reports", rows)
    baseline = ReleaseManager(lake).publish(reports_df, edition=1, resume=True)
    failed = fail_fact_stage(ReleaseManager(lake), reports_df, edition=2)
    files_before = list_part_files(failed)
    assert ReleaseManager(lake).in_force() == baseline

    resumed = ReleaseManager(lake).publish(reports_df, edition=2, resume=True)
    assert ReleaseManager(lake).in_force() == resumed and read_layers(
        resumed
    ) == read_layers(baseline)
    assert list_part_files(resumed) & files_before == {
        file for file in files_before if FACT.name not in file.parts
    }
    assert all(
        FACT.name in file.parts for file in list_part_files(resumed) - files_before
    )
    assert ReleaseManager(lake).roll_back() == baseline


@pytest.mark.parametrize("edition, resume", [(1, False), (2, True)])
def test_resume_requires_flag_and_incomplete_release_of_same_edition(
    spark, lake, edition, resume
):
    one_row_df, two_row_df = (
        make_input_df(spark, "crash_reports", map(report, range(n))) for n in (1, 2)
    )
    fail_fact_stage(ReleaseManager(lake), one_row_df, edition=1)
    second = ReleaseManager(lake).publish(two_row_df, edition, resume)
    third = ReleaseManager(lake).publish(one_row_df, edition, resume=True)
    assert [
        (release.number, FACT.read(release.lake).count()) for release in (second, third)
    ] == [(2, 2), (3, 1)]


def test_release_lands_standard_gzipped_csv(spark, lake, tmp_path):
    summary = ' Made up for the test: "fog", ice\nand a crosswind near Zürich '
    data_dir = write_tables(
        tmp_path / "wordy",
        crash_reports=[report(n, summary=summary) for n in range(500)],
    )
    release = ReleaseManager(lake).publish(
        read_table(spark, data_dir, "crash_reports"), edition=1
    )
    (file,) = local_path(landing_folder(release.lake)).glob("part-*")
    assert file.stat().st_size < 500 * len(summary) / 3
    records = csv.DictReader(io.StringIO(gzip.decompress(file.read_bytes()).decode()))
    assert [(int(row["report_id"]), row["summary"]) for row in records] == [
        (n, summary) for n in range(500)
    ]


def test_min_year_filters_dimensions(spark, odd_dir, lake):
    build_models_since_year(spark, odd_dir, lake.root, min_year=2009)
    assert sorted(collect_tuples(DIM_DATE.read(lake).select("year"))) == [
        (2009,),
        (2011,),
    ]


def test_every_report_is_accepted_or_quarantined(spark, odd_dir, lake):
    reports_df = read_table(spark, odd_dir, "crash_reports")
    stored_df = validate_and_store_reports(reports_df, lake.folder("screened"))
    assert bag(stored_df.drop("reasons", "verdict")) == bag(reports_df)
    partition_dirs = {
        path.name for path in local_path(lake.folder("screened")).glob("verdict=*")
    }
    assert partition_dirs == {"verdict=accepted", "verdict=quarantined"}


def test_surrogate_keys_map_one_to_one_to_dimension_members(any_spark, odd_dir):
    fact_table = keyed_fact(any_spark, odd_dir).toArrow()
    natural_keys = {
        "date_key": ["crash_date"],
        "aircraft_key": ["aircraft_type"],
        "operator_key": ["operator", "country"],
    }
    assert_same_table(
        fact_table.drop_columns(list(natural_keys)),
        run_sql(spec_sql("fact_members"), odd_dir),
    )
    for surrogate_key, natural_key in natural_keys.items():
        pairs = set(collect_tuples(fact_table.select([surrogate_key, *natural_key])))
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
        )
        assert all((pair[0] is None) == (pair[1] is None) for pair in pairs)
