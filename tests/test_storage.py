"""Tests for year-partitioned storage, catalog tables and scratch space."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import input_file_name

from crashlake.schemas import INT, TEXT, columns
from crashlake.scratch import (
    CHECKPOINT_DIR_SETTING,
    pin,
    pin_result,
    scratch_scope,
    get_scratch_root,
)
from crashlake.sources.drifted import read_with_schema_drift
from crashlake.sources.filesystem import exists
from crashlake.sources.lakehouse import DATABASE_SETTING, Lakehouse
from crashlake.sources.partitioned import NULL_PARTITION
from crashlake.sources.stored_files import list_objects
from tests.support import (
    parquet_file_mtimes,
    df_from_columns,
    local_path,
    collect_tuples,
)

NOTES = columns(note=TEXT, year=INT)
STORED = {("a", 1990), ("b", 1990), ("c", 1991), ("d", 1992), ("e", None)}


def make_notes_df(spark, rows):
    return spark.createDataFrame(list(rows), NOTES)


@pytest.fixture
def store(any_spark, tmp_path):
    notes_store = Lakehouse.at(any_spark, str(tmp_path)).store("notes", NOTES)
    notes_store.replace_all(make_notes_df(any_spark, STORED))
    return notes_store


@pytest.fixture
def table(lake):
    notes_table = lake.external_table("notes", lake.store("notes", NOTES))
    notes_table.store.replace_all(make_notes_df(lake.spark, STORED))
    notes_table.recreate()
    return notes_table


def test_writes_one_snappy_file_per_small_partition(store):
    files = sorted(map(Path, parquet_file_mtimes(store.root)))
    assert [file.parent.name for file in files] == [
        "year=1990",
        "year=1991",
        "year=1992",
        f"year={NULL_PARTITION}",
    ]
    assert all(file.name.endswith(".snappy.parquet") for file in files)
    assert set(collect_tuples(store.read())) == STORED
    assert store.partitions_of(store.files()) == {1990, 1991, 1992, None}


def test_skewed_partition_is_split_even_when_highly_compressible(spark, tmp_path):
    session = spark.newSession()
    target_bytes = 1 << 20
    n_duplicates = 400_000
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", target_bytes)
    store = Lakehouse.at(session, str(tmp_path)).store("notes", NOTES)
    df = session.range(-10, n_duplicates, numPartitions=20).selectExpr(
        "'copy' AS note", "if(id < 0, 1990, 1991) AS year"
    )
    store.replace_all(df)
    rows_per_file = collect_tuples(
        store.read().groupBy("year", input_file_name()).count()
    )
    assert [n_rows for year, _, n_rows in rows_per_file if year == 1990] == [10]
    assert (
        sum(n_rows for year, _, n_rows in rows_per_file if year == 1991) == n_duplicates
    )
    assert max(n_rows for *_, n_rows in rows_per_file) <= target_bytes / 6


def test_full_overwrite_removes_stale_partitions(store):
    store.replace_all(make_notes_df(store.spark, [("z", 1991)]))
    assert collect_tuples(store.read()) == [("z", 1991)]


def test_partition_overwrite_clears_only_specified_partitions(store):
    mtimes_before = parquet_file_mtimes(store.folder(1992))
    store.replace_partitions({1990, 1991, None}, store.read().filter("note = 'a'"))
    assert set(collect_tuples(store.read())) == {("a", 1990), ("d", 1992)}
    assert parquet_file_mtimes(store.folder(1992)) == mtimes_before


def test_partition_overwrite_lists_only_files_it_reads(store):
    files_discovered = (
        store.spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    store.replace_partitions(
        {1990, 1991}, store.read_partitions({1990, 1991, 2050}).filter("note = 'a'")
    )
    assert files_discovered.getCount() - count_before == 2
    assert collect_tuples(store.read_partitions({1990, 1991})) == [("a", 1990)]


def test_partition_read_does_not_open_other_partitions(store):
    for name in parquet_file_mtimes(store.folder(1990)):
        (local_path(store.folder(1990)) / name).write_text(
            "damaged on purpose for this test"
        )
    assert collect_tuples(store.read_partition(1991)) == [("c", 1991)]
    assert collect_tuples(store.read_partition(None)) == [("e", None)]
    assert collect_tuples(store.read_partition(2050)) == []
    assert collect_tuples(store.read().filter(store.within({1992}))) == [("d", 1992)]


def test_table_reads_only_registered_non_null_partitions(table):
    assert table.read().isEmpty()
    assert (
        table.register_stored_years()
        == table.register_stored_years()
        == [1990, 1991, 1992]
    )
    assert set(collect_tuples(table.read())) == STORED - {("e", None)}


def test_registers_capitalised_partition_dirs_and_skips_malformed_ones(table):
    for partition_dir in ("Year=1980", "year=81", "year=1982_old"):
        df_from_columns(table.store.spark, note=[partition_dir]).write.parquet(
            f"{table.store.root}/{partition_dir}"
        )
    table.register_stored_years()
    assert collect_tuples(table.read().filter("year < 1990")) == [("Year=1980", 1980)]


def test_partition_drop_and_rebuild_keep_files_and_continue_after_failure(table):
    mtimes_before = parquet_file_mtimes(table.store.root)
    table.register_stored_years()
    assert table.drop_years([1990, 1800, 1992]) == [1800]
    assert collect_tuples(table.read()) == [("c", 1991)]
    table.rebuild()
    assert table.registered_years() == [1990, 1991, 1992]
    assert parquet_file_mtimes(table.store.root) == mtimes_before


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    lake = Lakehouse.at(spark, str(tmp_path / "the team's lake"))
    assert collect_tuples(
        lake.replace_table("notes", make_notes_df(spark, [("a", 1)]), "Anyone's notes")
    ) == [("a", 1)]
    assert (
        spark.catalog.getTable(lake.table_name("notes")).description == "Anyone's notes"
    )
    assert (
        sum(row.num_rows for row in list_objects(spark, lake.folder("notes")).collect())
        == 1
    )


def test_replace_table_handles_partitioning_changes_edge_case_years_and_empty_input(
    any_spark, tmp_path
):
    lake = Lakehouse.at(any_spark, str(tmp_path / "the team's lake"))
    edge_case_rows = STORED | {("early", 999), ("late", 12345)}
    for rows, partition_by_year in [
        (STORED, False),
        (edge_case_rows, True),
        (set(), True),
        (STORED, False),
    ]:
        lake.replace_table(
            "notes", make_notes_df(any_spark, rows), "Notes", partition_by_year
        )
        for df in (lake.table("notes"), lake.stored_table("notes")):
            assert (df.schema, set(collect_tuples(df))) == (NOTES, rows)
        assert [
            (table.name, table.description)
            for table in any_spark.catalog.listTables(lake.database)
        ] == [("notes", "Notes")]


def test_relative_root_resolves_to_absolute_path_for_catalog(spark):
    root = Lakehouse.at(spark, "relative/lake/").root
    assert root.startswith("file:/") and root.endswith("/relative/lake")
    assert Lakehouse.at(spark, root) == Lakehouse.at(spark, "relative/lake")


def test_temporary_lakehouse_uses_isolated_database_and_is_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(DATABASE_SETTING, "production")
    assert Lakehouse.at(session, str(tmp_path)).database == "production"
    with scratch_scope():
        temp_lake = Lakehouse.at(session, None)
        temp_lake.replace_table("notes", make_notes_df(session, STORED), "Notes")
    assert temp_lake.database != "production"
    assert not session.catalog.databaseExists(temp_lake.database)
    assert not exists(session, temp_lake.root)


def test_scratch_scope_removes_only_files_created_by_its_own_thread(spark):
    preexisting_df = pin(spark.range(3))
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        scoped_file = pin(spark.range(3)).inputFiles()[0]
        other_thread_df = pool.submit(pin, spark.range(3)).result()
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in scoped_file
    assert not exists(spark, scoped_file)
    assert preexisting_df.count() == other_thread_df.count() == 3


def test_materialized_result_outlives_intermediate_tables_but_not_enclosing_scope(
    spark,
):
    intermediate_files = []

    def build():
        intermediate_df = pin(spark.range(5))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 2")

    with scratch_scope():
        result_df = pin_result(build)
        assert intermediate_files and not any(
            exists(spark, file) for file in intermediate_files
        )
        assert sorted(collect_tuples(result_df)) == [(3,), (4,)]
    assert not any(exists(spark, file) for file in result_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[3,2,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///scratch"


def test_read_with_schema_drift_conforms_to_declared_schema(any_spark, tmp_path):
    files = {
        "wide": pa.table(
            {"YEAR": [1990, 2**40], "Note": ["a", "too large"], "extra": [1, 2]}
        ),
        "float": pa.table({"year": [1991.0, None]}),
    }
    for variant, arrow_table in files.items():
        parquet.write_table(arrow_table, tmp_path / f"{variant}.parquet")
    df = read_with_schema_drift(
        any_spark,
        {variant: f"{tmp_path}/{variant}.parquet" for variant in files},
        NOTES,
    )
    assert df.dtypes == [("note", "string"), ("year", "int"), ("variant", "string")]
    assert set(collect_tuples(df)) == {
        ("a", 1990, "wide"),
        ("too large", None, "wide"),
        (None, 1991, "float"),
        (None, None, "float"),
    }
