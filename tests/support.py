"""Helpers for building test inputs and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from crashlake.schemas import INPUT_TABLES

DEFAULT_REPORT_VALUES = {
    "date": "03/05/1990",
    "location": "Northtown, Arland",
    "operator": "Blue Airways",
    "type": "Maker X1",
    "aboard": "100.0",
    "fatalities": "10.0",
    "ground": "0",
}


def make_timestamp(days=0, **timedelta_kwargs):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def report(report_id, **texts):
    return {"report_id": report_id, **DEFAULT_REPORT_VALUES, **texts}


def make_revision(revision_id, report_id, day, change_kind="upsert", **values):
    timestamps = {
        "revised_at": make_timestamp(day),
        "received_at": make_timestamp(day, minutes=1),
    }
    return {
        "revision_id": revision_id,
        "change_kind": change_kind,
        **timestamps,
        **report(report_id, **values),
    }


def make_landing(file_id, file_name, day, csv_text):
    return {
        "file_id": file_id,
        "file_name": file_name,
        "landed_at": make_timestamp(day),
        "csv_text": csv_text,
    }


def column_list(*pairs):
    return [{"name": name, "dtype": dtype} for name, dtype in pairs]


def stored_object(object_key, **values):
    footer = {
        "num_rows": 10,
        "file_schema": column_list(("crash_date", "date"), ("aboard", "int")),
    }
    return {
        "object_key": object_key,
        "size_bytes": 1000,
        "modified_at": make_timestamp(),
        **footer,
        **values,
    }


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from the dicts in ``rows``, using the schema of the input table ``table_name``."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def df_from_columns(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        parquet.write_table(
            arrow_table(name, rows_by_table.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def collect_tuples(rows):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def bag(rows):
    return Counter(collect_tuples(rows))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and tiny float errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    def sort_rows(table):
        return sorted(
            collect_tuples(table),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def local_path(location):
    return Path(location.removeprefix("file:"))


def parquet_file_mtimes(location):
    """Return the modification time of each Parquet file under ``location``, keyed by relative path."""
    root_dir = local_path(location)
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in root_dir.rglob("*.parquet")
    }


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def brute_force_components(nodes, has_edge):
    """Map each node to its connected component (a frozenset) by checking ``has_edge`` pairwise."""
    components = {}
    for start in nodes:
        if start not in components:
            visited, frontier = {start}, [start]
            while frontier:
                current = frontier.pop()
                neighbours = [
                    other
                    for other in nodes
                    if other not in visited and has_edge(current, other)
                ]
                visited.update(neighbours)
                frontier += neighbours
            components |= dict.fromkeys(visited, frozenset(visited))
    return components
