"""Test jobs on small inputs against hand-calculated results, independent of any SQL implementation."""

from collections import Counter
from datetime import date

import pytest

from crashlake.jobs import JOBS
from tests.support import (
    bag,
    make_timestamp,
    make_landing,
    report,
    make_revision,
    stored_object,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def table(table_name, location):
    return {
        "schemaname": "s",
        "tablename": table_name,
        "location": location,
        "declared_schema": [],
    }


def partition(table_name, year, location):
    return {
        "schemaname": "s",
        "tablename": table_name,
        "partition_year": year,
        "location": location,
    }


def test_report_history_skips_noop_revisions_and_leaves_gap_while_deleted(run):
    revisions = [
        make_revision(1, 1, 1),
        make_revision(3, 1, 2, fatalities="12"),
        make_revision(2, 1, 2, fatalities="11"),
        make_revision(4, 1, 3, "delete"),
        make_revision(5, 1, 4, "delete"),
        *[make_revision(6, 1, 5, fatalities="12")] * 2,
        make_revision(7, 3, 6, "delete"),
        make_revision(8, 2, 6, "UPSERT", fatalities="0"),
    ]
    history_df = run(
        "report_history",
        crash_reports=[report(1), report(2)],
        report_revisions=revisions,
    )
    assert bag(
        history_df.select(
            "report_id", "version", "valid_from", "valid_to", "is_current", "fatalities"
        )
    ) == Counter(
        [
            (1, 1, None, make_timestamp(2), False, "10.0"),
            (1, 2, make_timestamp(2), make_timestamp(2), False, "11"),
            (1, 3, make_timestamp(2), make_timestamp(3), False, "12"),
            (1, 4, make_timestamp(5), None, True, "12"),
            (2, 1, None, None, True, "10.0"),
        ]
    )


def test_yearly_totals_are_restated_as_of_each_arrival_month(run):
    revisions = [
        make_revision(1, 1, 10, fatalities="15"),
        make_revision(2, 1, 5, fatalities="99", received_at=make_timestamp(40)),
        make_revision(3, 2, 41, date="01/01/1991", fatalities="?"),
        make_revision(4, 1, 100, "delete"),
    ]
    totals_df = run(
        "restated_yearly_totals",
        crash_reports=[report(1), report(2)],
        report_revisions=revisions,
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    assert bag(totals_df) == Counter(
        [
            (january, 1990, 2, 25),
            (february, 1990, 1, 15),
            (february, 1991, 1, 0),
            (april, 1991, 1, 0),
        ]
    )


def test_revision_lateness_deduplicates_and_treats_one_hour_delay_as_on_time(run):
    revisions = [
        *[make_revision(1, 1, 10, received_at=make_timestamp(10, hours=1))] * 2,
        make_revision(2, 2, 10, received_at=make_timestamp(10, seconds=-600)),
        make_revision(3, 2, 11, revised_at=None),
        make_revision(4, 1, 9, "unknown", received_at=make_timestamp(31)),
        make_revision(5, 3, 70, revised_at=None),
    ]
    assert bag(run("revision_lateness", report_revisions=revisions)) == Counter(
        [
            (date(2024, 1, 1), 3, 1, 0, 0, 1500.0, 3600.0),
            (date(2024, 2, 1), 1, 0, 1, 1, 22 * 86400.0, 22 * 86400.0),
            (date(2024, 3, 1), 1, 1, 0, 0, None, None),
        ]
    )


def test_airframe_histories_link_reports_across_registrations_but_not_manufacturers(
    run,
):
    reports = [
        report(5, registration="n-123", date="01/01/1980"),
        report(2, registration="N 123", serial_no="7/a"),
        report(9, registration="G-ABC", serial_no="7A", type="Maker X2"),
        report(1, registration="-", serial_no="7A", type="Other X1"),
        report(3, registration="--"),
        report(0, registration="N123", date="?"),
    ]
    airframes_df = run("airframe_histories", crash_reports=reports)
    assert bag(airframes_df) == Counter(
        [(5, 2, 3, 1), (2, 2, 3, 2), (9, 2, 3, 3), (1, 1, 1, 1), (3, 3, 1, 1)]
    )


def test_reconcile_partitions_flags_missing_misdirected_and_stale_partitions(run):
    keys = [
        "year=1990/a.parquet",
        "Year=1990/Month=1/b.parquet",
        "year=1991/a.parquet",
        "year=1992/a.parquet",
    ]
    keys += ["year=1993/_SUCCESS", "year=94/a.parquet"]
    partitions = [
        partition("t", 1990, "r/Year=1990"),
        partition("t", 1992, "r/year=1991/"),
    ]
    partitions += [
        partition("t", 1993, "r/year=1993/"),
        partition("gone", 1990, "r/year=1990/"),
    ]
    reconciled_df = run(
        "reconcile_partitions",
        lake_objects=[stored_object(f"r/{key}") for key in keys]
        + [stored_object("r2/year=1995/a.parquet")],
        catalog_tables=[table("t", "r")],
        catalog_partitions=partitions,
    )
    assert bag(reconciled_df.drop("schemaname")) == Counter(
        [
            ("t", 1990, 2, "ok"),
            ("t", 1991, 1, "missing"),
            ("t", 1992, 1, "misdirected"),
            ("t", 1993, 0, "stale"),
            ("gone", 1990, 0, "stale"),
        ]
    )


def test_aboard_outliers_exceed_five_mads_and_require_ten_crashes_per_type(run):
    aboard_by_type = {
        "Even": [10, 18, 18, 19, 20, 21, 22, 23, 33, 34],
        "Flat": [5] * 8 + [10, 11],
        "Few": [5] * 8 + [0, 99],
    }
    cases = [
        (aircraft_type, str(count))
        for aircraft_type, counts in aboard_by_type.items()
        for count in counts
    ]
    reports = [
        report(report_id, type=aircraft_type, aboard=count)
        for report_id, (aircraft_type, count) in enumerate(cases)
    ]
    outliers_df = run("aboard_outliers", crash_reports=reports)
    assert bag(outliers_df) == Counter(
        [(9, "Even", 34, 20.5, 2.5), (19, "Flat", 11, 5.0, 0.0)]
    )


def test_present_country_totals_add_up_to_all_crashes(run):
    places = [
        {"place_id": 1, "place_name": "Arland", "kind": "country"},
        {"place_id": 2, "place_name": "Old Arland", "kind": "alias", "parent_id": 1},
    ]
    locations = ["A, Arland", "B, old arland", "C, Nowhere", "Open Sea", None]
    reports = [
        report(report_id, location=location)
        for report_id, location in enumerate(locations)
    ]
    totals_df = run("present_country_totals", crash_reports=reports, place_names=places)
    assert bag(totals_df) == Counter(
        [("Arland", 1990, 2, 2, 20), (None, 1990, 1, 3, 30)]
    )


def test_orphan_objects_are_past_grace_period_and_not_part_of_any_partition(run):
    keys = [
        "r/year=1990/a",
        "r/year=1990/_temporary/0/a",
        "r/year=19900/a",
        "r/in/a",
        "r2/a",
        "r2/_SUCCESS",
        "r2/",
    ]
    recent_objects = [
        stored_object("r2/on time", modified_at=make_timestamp(1)),
        stored_object("r2/new", modified_at=make_timestamp(8)),
    ]
    orphans_df = run(
        "find_orphan_objects",
        lake_objects=[*map(stored_object, keys), *recent_objects],
        catalog_tables=[table("t", "r"), table("inner", "r/in/")],
        catalog_partitions=[partition("gone", 1, "r/year=1990")],
    )
    assert bag(orphans_df.select("object_key", "reason", "table_root")) == Counter(
        [
            ("r/year=1990/_temporary/0/a", "unfinished", "r/"),
            ("r/year=19900/a", "unregistered", "r/"),
            ("r/in/a", "unregistered", "r/in/"),
            ("r2/a", "no_table", None),
        ]
    )


def test_consolidation_takes_each_count_from_highest_priority_non_null_source(run):
    header = "Date,Location,Operator,Type,Aboard,Fatalities,Ground\n"
    archive_row = {
        "crash_date": date(1990, 3, 5),
        "operator": "B",
        "type": "C",
        "aboard": 80,
        "ground": -1,
    }
    master_df = run(
        "consolidate_crash_sources",
        crash_reports=[
            report(1, location=None, operator="B", type="C", aboard="?", ground=""),
            report(2, date="?"),
        ],
        landed_files=[
            make_landing(
                1, "a.csv", 0, f"{header}03/05/1990,,B,C,20,15,\n03/05/1990,,B,C,25,,"
            )
        ],
        archive_rows=[
            {"file_path": "a.parquet", "row_no": 0, **archive_row},
            {"file_path": "a.parquet", "row_no": 1, **archive_row, "location": ""},
        ],
    )
    assert bag(master_df.drop("crash_date", "operator", "type")) == Counter(
        [
            (None, 25, 10, -1, "High", 1990, "published", 1, 2, 1, True),
            ("", 80, None, -1, "High", 1990, "archive", 0, 0, 1, False),
        ]
    )
