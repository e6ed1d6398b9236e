"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import os
import random
from pathlib import Path

import pytest
from pyarrow import parquet

from crashlake.jobs import JOBS
from crashlake.schemas import LONG, columns
from crashlake.scratch import CHECKPOINT_DIR_SETTING
from crashlake.sources.filesystem import write_text
from crashlake.sources.partitioned import PartitionedStore
from crashlake.specs import spec_sql
from crashlake.streaming.arrivals import BATCH_FILES_SETTING
from crashlake.streaming.keyed_table import BUCKETS_SETTING, KeyedTable
from crashlake.streaming.live_totals import read_live_reports, stream_revised_totals
from crashlake.streaming.reports import stream_curate_reports
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    arrow_table,
    assert_same_table,
    parquet_file_mtimes,
    df_from_columns,
    make_landing,
    report,
    make_revision,
    run_sql,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = {
    "stream_curate_reports": "crash_reports",
    "stream_aircraft_dimension": "crash_reports",
    "stream_landed_files": "landed_files",
    "stream_revised_totals": "report_revisions",
    "stream_daily_revisions": "report_revisions",
    "stream_toll_alerts": "report_revisions",
    "stream_partition_discovery": "lake_objects",
}
N_FILES = 4


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    last_commit = max(
        Path(out_dir).glob("stream_progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_after_out_of_order_input_restart_and_replay(
    spark, odd_dir, tmp_path, name
):
    session = spark.newSession()
    session.conf.set(BATCH_FILES_SETTING, "1")
    source_table = STREAMED_TABLES[name]
    out_dir = str(tmp_path / "lake")
    for table in EDGE_CASE_TABLES.keys() - {source_table}:
        parquet.write_table(
            arrow_table(table, EDGE_CASE_TABLES[table]), tmp_path / f"{table}.parquet"
        )
    source_dir = tmp_path / f"{source_table}.parquet"
    source_dir.mkdir()
    rows = random.Random(0).sample(
        EDGE_CASE_TABLES[source_table], len(EDGE_CASE_TABLES[source_table])
    )
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    scratch_before = set(scratch_dir.iterdir())

    def write_files_and_run(*file_numbers):
        for number in file_numbers:
            parquet.write_table(
                arrow_table(source_table, rows[number::N_FILES]),
                source_dir / f"{number}.parquet",
            )
        return JOBS[name](session, str(tmp_path), out_dir)

    write_files_and_run(0, 1, 2)
    delete_last_commit(out_dir)
    assert_same_table(
        write_files_and_run(3).toArrow(), run_sql(spec_sql(name), odd_dir)
    )
    assert len(list(Path(out_dir).glob("stream_progress/*/commits/[0-9]*"))) == N_FILES
    assert set(scratch_dir.iterdir()) == scratch_before


def test_live_reports_match_batch_merge(spark, odd_dir, lake):
    stream_revised_totals(spark, odd_dir, lake.root)
    assert_same_table(
        read_live_reports(lake).toArrow(), run_sql(spec_sql("merge_revisions"), odd_dir)
    )


def test_late_file_with_old_mtime_is_not_skipped(spark, tmp_path, lake):
    source_dir = tmp_path / "crash_reports.parquet"
    source_dir.mkdir()
    parquet.write_table(
        arrow_table("crash_reports", [report(1)]), source_dir / "recent.parquet"
    )
    stream_curate_reports(spark, str(tmp_path), lake.root)
    parquet.write_table(
        arrow_table("crash_reports", [report(2)]), source_dir / "restored.parquet"
    )
    os.utime(source_dir / "restored.parquet", (1, 1))
    assert sorted(
        collect_tuples(
            stream_curate_reports(spark, str(tmp_path), lake.root).select("report_id")
        )
    ) == [(1,), (2,)]


def delivery(number):
    csv_text = f"Date,Location,Operator,Type,Aboard,Fatalities,Ground\n01/01/1990,A,B,C,500,{number},0"
    return make_landing(number, f"desk-{number % 200}.csv", number, csv_text)


@pytest.mark.parametrize(
    "name, row",
    [
        (
            "stream_aircraft_dimension",
            lambda number: report(number, type=f"Type {number % 200}"),
        ),
        ("stream_landed_files", delivery),
        (
            "stream_revised_totals",
            lambda number: make_revision(
                number, number % 200, number, fatalities=str(number)
            ),
        ),
        (
            "stream_toll_alerts",
            lambda number: make_revision(
                number, number % 200, number, fatalities=str(number)
            ),
        ),
    ],
)
def test_single_row_batch_reads_and_writes_one_bucket_per_table(
    spark, lake, tmp_path, monkeypatch, name, row
):
    source_table = STREAMED_TABLES[name]
    rows = [row(number) for number in range(201)]
    tables = {
        "crash_reports": [report(number) for number in range(200)],
        source_table: rows,
    }
    for table, table_rows in (tables | {source_table: rows[:-1]}).items():
        (tmp_path / f"{table}.parquet").mkdir()
        parquet.write_table(
            arrow_table(table, table_rows),
            tmp_path / f"{table}.parquet/backlog.parquet",
        )
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "8")
    JOBS[name](session, str(tmp_path), lake.root)
    mtimes_before = parquet_file_mtimes(lake.root)

    opened_paths = []
    original_read_path = PartitionedStore.read_path

    def record_batch_reads(store, *paths):
        if store.spark.sparkContext.getLocalProperty("streaming.sql.batchId"):
            opened_paths.extend(paths)
        return original_read_path(store, *paths)

    monkeypatch.setattr(PartitionedStore, "read_path", record_batch_reads)
    parquet.write_table(
        arrow_table(source_table, rows[-1:]),
        tmp_path / f"{source_table}.parquet/late.parquet",
    )
    result = JOBS[name](session, str(tmp_path), lake.root).toArrow()

    assert_same_table(
        result, run_sql(spec_sql(name), write_tables(tmp_path / "whole", **tables))
    )
    written_dirs = {
        Path(file).parent
        for file, _ in parquet_file_mtimes(lake.root).items() - mtimes_before.items()
    }
    for bucket_dirs in (written_dirs, set(map(Path, opened_paths))):
        assert (
            0
            < len(bucket_dirs)
            == len({bucket_dir.parent for bucket_dir in bucket_dirs})
        )
    assert len(mtimes_before) >= 8


def test_keyed_table_stays_compact_and_recovers_from_truncated_manifest(spark, lake):
    table = KeyedTable(lake, "tallies", columns(key=LONG, n=LONG), ("key",))
    table.load_once(df_from_columns(spark, key=[1], n=[0]))

    def increment(batch_id):
        update = table.update(df_from_columns(spark, key=[1]), batch_id)
        update.upsert(update.stored().selectExpr("key", "n + 1 AS n"))

    for batch_id in (0, 1, 1, 2, 3):
        increment(batch_id)
    write_text(
        spark, table.manifest_path(table.manifests()[-1].side), '{"batch_id": 3, "si'
    )
    assert collect_tuples(table.read()) == [(1, 3)]
    increment(3)
    assert collect_tuples(table.read()) == [(1, 4)]
    assert len(parquet_file_mtimes(table.store.root)) == 2
    with pytest.raises(ValueError, match="ahead of the stream"):
        increment(0)
