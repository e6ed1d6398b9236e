"""CSV as files and as text in a column. The scrambled texts are made up for the tests."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql.functions import transform

from crashlake.functions.csv_text import split_fields, split_records, unquote
from crashlake.sources.raw_csv import read_raw_csv, write_raw_csv
from tests.support import df_from_columns, collect_tuples

SPECIAL_CHARS = 'a,"\\\r\n \t#\x00\N{BYTE ORDER MARK}\N{AIRPLANE DEPARTURE}'
TEXTS = [
    "".join(chars)
    for n in range(5)
    for chars in itertools.product(SPECIAL_CHARS, repeat=n)
]


def test_round_trip_preserves_text(any_spark, tmp_path):
    texts = [*TEXTS, None, "null", "NULL", 'line, "quoted"\n' * 200_000]
    row_ids = [str(i) for i in range(len(texts))]
    write_raw_csv(
        df_from_columns(any_spark, number=row_ids, inner=texts, last=texts),
        str(tmp_path),
    )
    result_df = read_raw_csv(any_spark, str(tmp_path), ["number", "inner", "last"])
    assert set(collect_tuples(result_df)) == {
        (row_id, text or None, text or None) for row_id, text in zip(row_ids, texts)
    }


def test_output_is_readable_by_stdlib_csv(spark, tmp_path):
    texts = ['say "hi", twice\n', "back\\slash", " padded "]
    write_raw_csv(df_from_columns(spark, text=texts).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multi_line", [True, False])
def test_resolves_column_names_case_insensitively(
    any_spark, tmp_path, line_end, multi_line
):
    lines = [
        "\N{BYTE ORDER MARK}Flight #,cn.ln,TYPE,Date",
        "7,12,Maker X1,03/05/1990",
        "",
    ]
    (tmp_path / "export.csv").write_text(
        line_end.join(lines), encoding="utf-8", newline=""
    )
    df = read_raw_csv(
        any_spark, str(tmp_path), ["date", "type", "cn.ln", "Flight #"], multi_line
    )
    assert collect_tuples(df) == [("03/05/1990", "Maker X1", "12", "7")]


def test_error_names_missing_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Date\n03/05/1990\n")
    with pytest.raises(ValueError, match="lacks type"):
        read_raw_csv(spark, str(tmp_path), ["date", "type"])


def test_mismatched_headers_fail_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "first.csv").write_text("date,type\n03/05/1990,X1\n")
    (tmp_path / "second.csv").write_text("type,date\nX1,03/05/1990\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_csv(spark, str(tmp_path), ["date", "type"]).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_csv_column_into_original_values(spark, line_end):
    rng = random.Random(0)
    tables = [
        [rng.choices(TEXTS, k=rng.randint(2, 5)) for _ in range(rng.randint(0, 6))]
        for _ in range(300)
    ]
    tables = [
        [["header"], *table] for table in [*tables, [['""' * 100_000, "x" * 500_000]]]
    ]

    def to_csv_text(table):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(table)
        return buffer.getvalue()

    parsed_col = transform(
        split_records("text"), lambda record: transform(split_fields(record), unquote)
    )
    assert [
        table
        for (table,) in collect_tuples(
            df_from_columns(spark, text=map(to_csv_text, tables)).select(parsed_col)
        )
    ] == tables
