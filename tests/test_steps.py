"""Tests for individual pipeline steps on real files and the CLI that exposes them."""

import json
import logging
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from crashlake.cli import build_parser, main
from crashlake.jobs import COMMANDS, JOBS
from crashlake.plans import steps
from crashlake.revisions.merge import ReportStore
from crashlake.schemas import CURATED
from crashlake.warehouse.catalog_table import curated_table
from crashlake.warehouse.curation import curate, curated_store, store_curated
from tests.support import (
    bag,
    parquet_file_mtimes,
    make_input_df,
    local_path,
    report,
    make_revision,
    collect_tuples,
    write_tables,
)

EXPORT = (
    "index,Date,Location,Operator,Type,Aboard,Fatalities,Ground,Summary\n"
    '0,03/05/1990,"Northtown, Arland",Blue Airways,Maker X1,100.0,10.0,0.0,"Two\nlines, ""quoted"""\n'
    "1,06/01/2009,Open Sea,Red Cargo,Other Y2,4.0,0.0,,\n"
    "2,unknown,,,,,,,\n"
)


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    return str(tmp_path / "export.csv")


@pytest.fixture
def old_files(tmp_path):
    files = {
        "Year=1990/data.parquet/a.parquet": {
            "Operator": ["A", "B"],
            "Aboard": [1.0, 2.0],
        },
        "Year=1991/data.parquet/a.parquet": {"Operator": ["C"], "Route": ["X - Y"]},
        "Year=0999/data.parquet/a [1]+%20.parquet": {"operator": ["M"], "Aboard": [3]},
        "Year=nan/data.parquet/a.parquet": {"Operator": ["D"]},
        "Year=1981/Month=1/a.parquet": {"Operator": list("EFGHIJK")},
        "Year=1981/Month=2/a.parquet": {"Operator": ["L"]},
    }
    for name, values in files.items():
        (tmp_path / "old" / name).parent.mkdir(parents=True)
        parquet.write_table(pa.table(values), tmp_path / "old" / name)
    return tmp_path / "old"


def test_steps_build_star_schema_from_csv_export(spark, export, lake):
    def collect_years(partitions_df):
        return [
            int(name.removeprefix("year=")) for (name,) in collect_tuples(partitions_df)
        ]

    assert steps.curate_csv(spark, lake.root, export).count() == 3
    assert steps.declare_table(spark, lake.root).isEmpty()
    assert collect_years(steps.register_years(spark, lake.root)) == [1990, 2009]
    assert collect_years(steps.unregister_years(spark, lake.root, 1990)) == [2009]
    audit_df = steps.check_table(spark, lake.root).select(
        "year", "status", "n_rows", "n_drifted_files"
    )
    assert set(collect_tuples(audit_df)) == {
        (1990, "missing", 1, 0),
        (2009, "ok", 1, 0),
        (None, "no_year", 1, 0),
    }
    assert collect_tuples(steps.refresh_models(spark, lake.root).select("year")) == [
        (2009,)
    ]
    assert collect_tuples(lake.table("dim_operator")) == [(None, "Red Cargo")]
    assert collect_tuples(lake.table("dim_aircraft").select("full_type")) == [
        ("Other Y2",)
    ]
    assert collect_tuples(lake.table("dim_date").select("year")) == [(2009,)]
    assert collect_years(steps.unregister_years(spark, lake.root)) == []
    assert steps.refresh_models(spark, lake.root).isEmpty()

    steps.register_years(spark, lake.root)
    fact_df = steps.refresh_models(spark, lake.root).select(
        "year", "country", "survivors", "crash_severity"
    )
    assert sorted(collect_tuples(fact_df)) == [
        (1990, "Arland", 90, "Medium"),
        (2009, None, 4, "None"),
    ]


def test_landed_dataset_keeps_source_columns_and_can_be_curated(spark, lake, tmp_path):
    record = {
        "Date": "03/05/1990",
        "Location": "A, B",
        "Operator": "C",
        "Type": "D E",
        "Flight #": "7",
    }
    (tmp_path / "dataset.json").write_text(
        json.dumps({**record, "Aboard": 9.0, "Fatalities": 2.0, "Ground": None})
    )
    landed_df = steps.land_dataset(
        spark, str(tmp_path / "dataset.json"), lake.root, "json"
    )
    assert collect_tuples(landed_df.select("Flight #", "Aboard")) == [("7", "9.0")]
    assert collect_tuples(
        steps.curate_csv(spark, lake.root).select("aircraft_maker", "survivors")
    ) == [("D", 7)]


def test_revisions_update_only_incremental_star_schema(spark, export, lake, tmp_path):
    steps.curate_csv(spark, lake.root, export)
    steps.refresh_models(spark, lake.root)
    ReportStore(lake).load(
        make_input_df(spark, "crash_reports", [report(1), report(2, date="01/01/1991")])
    )
    feed_dir = write_tables(
        tmp_path / "feed", report_revisions=[make_revision(1, 1, 5, "delete")]
    )

    summary_df = steps.apply_revisions(
        spark, f"{feed_dir}/report_revisions.parquet", lake.root
    )
    assert sorted(
        collect_tuples(summary_df.select("year", "rows_after", "rewritten"))
    ) == [(1990, 0, True), (1991, 1, False)]
    assert collect_tuples(lake.table("yearly_dim_date").select("year")) == [(1991,)]
    assert sorted(collect_tuples(lake.table("dim_date").select("year"))) == [
        (1990,),
        (2009,),
    ]


def test_flatten_files_preserves_all_columns_and_is_idempotent(spark, old_files, lake):
    steps.flatten_files(spark, str(old_files), lake.root)
    flattened_df = steps.flatten_files(spark, str(old_files), lake.root).select(
        "Operator", "Aboard", "Route", "year"
    )
    assert sorted(collect_tuples(flattened_df)) == [
        ("A", 1.0, None, 1990),
        ("B", 2.0, None, 1990),
        ("C", None, "X - Y", 1991),
        ("M", 3.0, None, 999),
    ]
    assert {name[:9] for name in parquet_file_mtimes(lake.folder("flattened"))} == {
        "year=0999",
        "year=1990",
        "year=1991",
    }


def test_flatten_files_reports_corrupt_files_and_does_not_open_unselected_files(
    spark, old_files, lake, caplog
):
    valid = (old_files / "Year=1990/data.parquet/a.parquet").read_bytes()
    # Corrupted on purpose for this test.
    corrupt_files = {
        "empty": b"",
        "footer": valid[:-200] + b"\xff" * 192 + valid[-8:],
        "page": b"\xff" * 40 + valid[40:],
    }
    for name, content in corrupt_files.items():
        for directory in (
            "Year=1990/data.parquet",
            "Year=nan/data.parquet",
            "Year=1981",
        ):
            (old_files / directory / f"{name}.parquet").write_bytes(content)
    with caplog.at_level(logging.INFO, logger="crashlake"):
        assert steps.flatten_files(spark, str(old_files), lake.root).count() == 4

    assert (
        "{'ignored': 5, 'no_year': 4, 'rewritten': 3, 'unreadable': 3}" in caplog.text
    )
    manifest_df = spark.read.parquet(lake.folder("flattened_files"))
    assert set(
        collect_tuples(
            manifest_df.filter("problem IS NOT NULL").select("file_path", "status")
        )
    ) == {
        (f"Year=1990/data.parquet/{name}.parquet", "unreadable")
        for name in corrupt_files
    }
    assert set(
        collect_tuples(manifest_df.filter("num_rows IS NOT NULL").select("status"))
    ) == {("rewritten",)}


def test_migrate_files_casts_to_declared_types_for_every_layout(spark, old_files, lake):
    migrated_df = steps.migrate_files(spark, str(old_files), lake.root)
    assert bag(migrated_df.select("status", "year", "aboard")) == {
        ("rewritten", 999, 3): 1,
        ("rewritten", 1981, None): 8,
        ("rewritten", 1990, 1): 1,
        ("rewritten", 1990, 2): 1,
        ("rewritten", 1991, None): 1,
        ("no_year", None, None): 1,
    }


def test_audit_detects_each_issue_type_and_ignores_column_case_and_order(spark, lake):
    dates = [f"01/01/{year}" for year in range(1990, 1995)] + [None]
    store_curated(
        make_input_df(spark, "crash_reports", [report(1, date=date) for date in dates]),
        lake,
    )
    table = curated_table(lake)
    local_path(table.store.folder(1980)).mkdir()
    table.rebuild()
    table.drop_years([1990])
    df = table.store.read_partition(1994).drop("year")
    df.withColumn("aboard", df.aboard / 2).write.parquet(
        table.store.folder(1991), mode="append"
    )
    df.select([name.upper() for name in reversed(df.columns)]).write.parquet(
        table.store.folder(1992), mode="append"
    )
    (local_path(table.store.folder(1993)) / "cut.parquet").write_text(
        "made up for the test: not Parquet"
    )

    assert set(
        collect_tuples(steps.check_table(spark, lake.root).drop("total_bytes"))
    ) == {
        (1980, "stale", 0, 0, 0, 0),
        (1990, "missing", 1, 1, 0, 0),
        (1991, "ok", 2, 2, 1, 0),
        (1992, "ok", 2, 2, 0, 0),
        (1993, "ok", 2, 1, 0, 1),
        (1994, "ok", 1, 1, 0, 0),
        (None, "no_year", 1, 1, 0, 0),
    }


def test_coarsen_files_converts_month_partitions_to_column(spark, old_files, lake):
    coarsened_df = steps.coarsen_files(spark, str(old_files), lake.root)
    assert bag(coarsened_df.select("year", "month")) == {(1981, 1): 7, (1981, 2): 1}
    assert [
        name.split("/")[:-1] for name in parquet_file_mtimes(lake.folder("coarsened"))
    ] == [["year=1981"]]


def test_upgrade_files_conforms_mixed_schemas_to_curated_schema(spark, old_files, lake):
    upgraded_df = steps.upgrade_files(
        spark, f"{old_files}/Year=1990,{old_files}/Year=1991", lake.root
    )
    assert upgraded_df.schema == CURATED
    assert dict(collect_tuples(upgraded_df.select("operator", "aboard"))) == {
        "A": 1,
        "B": 2,
        "C": None,
    }


def test_files_are_described_from_parquet_footers_and_previewed(spark, old_files):
    file_preview_df = steps.preview_files(
        spark, str(old_files / "Year=1981/Month=1/a.parquet")
    )
    assert sorted(collect_tuples(file_preview_df.select("Operator", "file_rows"))) == [
        (operator, 7) for operator in "EFGHI"
    ]

    (old_files / "Year=1990/damaged.parquet").write_text(
        "made up for the test: not Parquet"
    )
    schemas_df = steps.describe_files(spark, str(old_files / "Year=1990")).drop(
        "folder", "object_key"
    )
    assert set(collect_tuples(schemas_df)) == {
        (1, "Operator", "string"),
        (2, "Aboard", "double"),
        (None, None, None),
    }
    assert set(
        collect_tuples(
            steps.inspect_files(spark, str(old_files / "Year=1990"), n_values=3)
        )
    ) == {
        ("data.parquet/a.parquet", 1, "Operator", "string", 2, "A", "B", None),
        ("data.parquet/a.parquet", 2, "Aboard", "double", 2, "1", "2", None),
        ("damaged.parquet", *[None] * 7),
    }
    dir_preview_df = steps.preview_files(spark, str(old_files / "Year=1990")).select(
        "file_path", "file_rows"
    )
    assert bag(dir_preview_df) == {
        ("data.parquet/a.parquet", 2): 2,
        ("damaged.parquet", None): 1,
    }


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, lake):
    store = curated_store(lake)
    for batch_id, dates in enumerate(
        [("01/01/1990", "01/01/1991", None), ("01/02/1990", None), ("01/03/1990",)]
    ):
        reports_df = make_input_df(
            spark, "crash_reports", [report(batch_id, date=date) for date in dates]
        )
        curate(reports_df).write.parquet(store.root, mode="append", partitionBy="year")
    rows_before = bag(store.read())
    mtimes_before = parquet_file_mtimes(store.folder(1991))

    summary_df = steps.compact_curated(spark, lake.root).select(
        "year", "files_before", "files_after", "compacted"
    )
    assert set(collect_tuples(summary_df)) == {
        (1990, 3, 1, True),
        (None, 2, 1, True),
        (1991, 1, 1, False),
    }
    assert bag(store.read()) == rows_before
    assert parquet_file_mtimes(store.folder(1991)) == mtimes_before
    assert steps.compact_curated(spark, lake.root).filter("compacted").isEmpty()


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_documentation_lists_every_command():
    root = Path(__file__).parents[1]
    for document, names in {"README.md": COMMANDS, "docs/jobs.md": JOBS}.items():
        text = (root / document).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


@pytest.mark.usefixtures("spark")
def test_cli_passes_typed_options_and_saves_result(export, tmp_path):
    main(
        [
            "curate_csv",
            "--source",
            export,
            "--out-dir",
            f"{tmp_path}/lake",
            "--multi-line",
        ]
    )
    main(
        [
            "refresh_models",
            "--out-dir",
            f"{tmp_path}/lake",
            "--min-year",
            "2000",
            "--save",
            f"{tmp_path}/fact",
        ]
    )
    assert parquet.read_table(tmp_path / "fact")["operator"].to_pylist() == [
        "Red Cargo"
    ]
