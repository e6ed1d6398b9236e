"""Tests comparing column expressions with pure Python reference implementations."""

import itertools
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from crashlake.functions.basics import most_frequent, percent, row_hash
from crashlake.functions.derived import (
    country_of,
    maker_of,
    classify_severity,
    stops_of,
)
from crashlake.functions.instants import utc_day, utc_month
from crashlake.functions.parsing import parse_count, parse_date, parse_hour
from crashlake.functions.paths import folder_of, is_data_file
from tests.support import df_from_columns, make_timestamp, collect_tuples


def evaluate(spark, function, values):
    return dict(
        collect_tuples(
            df_from_columns(spark, value=values).select("value", function("value"))
        )
    )


def reference_parse_count(text):
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text, re.ASCII):
        return None
    truncated = int(Decimal(text))
    return truncated if -(2**31) <= truncated < 2**31 else None


def day_or_none(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


def test_parse_count_truncates_decimals_toward_zero(any_spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("07.-+ \ne,", repeat=n)
    ]
    texts += [
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "0" * 50 + "7",
        "1." + "9" * 50,
    ]
    texts += [
        "9" * 50,
        "3d",
        "NaN",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "\N{NO-BREAK SPACE}5",
        "\x005",
        "\x0b5\x0c",
    ]
    assert evaluate(any_spark, parse_count, texts) == {
        text: reference_parse_count(text) for text in texts
    }


def test_parse_date_accepts_only_valid_calendar_dates(any_spark):
    expected = {
        f"{month:02}/{day:02}/{year:04}": day_or_none(year, month, day)
        for year, month, day in itertools.product(
            (1, 1582, 1900, 2000, 2011, 9999), range(14), range(33)
        )
    }
    assert evaluate(any_spark, parse_date, expected) == expected


EXAMPLES = {
    parse_date: dict.fromkeys(
        ["9/7/2001", " 09/07/2001", "09/07/2001\n", "09/07/01", "2001-09-07", "", None]
    ),
    parse_hour: {
        "0:00": 0,
        "09:59": 9,
        "23:59": 23,
        "24:00": None,
        "12:60": None,
        "1430": None,
        "c 14:30": None,
    },
    maker_of: {
        "Maker X1 B": "Maker",
        "Maker": "Maker",
        " Maker": "",
        "A\tB C": "A\tB",
        "": "",
        None: None,
    },
    country_of: {
        "A, B,  Land ": "Land",
        "Town,\tLand": "\tLand",
        "Town, ": "",
        "Open Sea": None,
        None: None,
    },
    stops_of: {
        "A - B": ["A", "B"],
        " A  -  - B": ["A", "B"],
        "A - - B": ["A", "- B"],
        "A-B": ["A-B"],
        "": [],
    },
    folder_of: {"a/é/c.parquet": "a/é/", "a/": "a/", "c.parquet": ""},
    is_data_file: {
        "a/b.parquet": True,
        "a/.b.parquet": False,
        "_a/b.parquet": False,
        "a/b.PARQUET": False,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_edge_cases(any_spark, function):
    assert evaluate(any_spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_severity_thresholds_match_rounding_to_one_decimal(spark):
    counts_df = (
        spark.range(1, 2_001)
        .toDF("aboard")
        .withColumn("fatalities", explode(sequence(lit(1), "aboard")))
    )
    rounded_pct = F.round(col("fatalities") / col("aboard") * 100, 1)
    expected_severity = (
        when(rounded_pct < 5, "Low").when(rounded_pct < 30, "Medium").otherwise("High")
    )
    assert counts_df.filter(
        classify_severity("fatalities", "aboard") != expected_severity
    ).isEmpty()


def test_null_fatality_rate_is_high_severity_unless_zero_fatalities(any_spark):
    counts_df = df_from_columns(
        any_spark, fatalities=[0, 0, None, 3, 3], aboard=[0, None, 5, 0, None]
    )
    result_df = counts_df.select(
        percent("fatalities", "aboard"), classify_severity("fatalities", "aboard")
    )
    assert collect_tuples(result_df) == [(None, "None")] * 2 + [(None, "High")] * 3


def test_row_hash_avoids_concatenation_collisions(spark):
    left, right = zip(
        *itertools.product(
            [None, "", "a", "b", "ab", "-1", "1:a", "a|1:b", "|"], repeat=2
        )
    )
    hashes_df = df_from_columns(spark, left=left, right=right).select(
        row_hash("left", "right")
    )
    assert len(set(collect_tuples(hashes_df))) == len(left)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = df_from_columns(spark, value=[None, "b", "B", "A"], n=[9, 4, 4, 1])
    assert collect_tuples(counts_df.agg(most_frequent("value", "n"))) == [("B",)]


def test_utc_day_and_month_ignore_session_time_zone(contrary_spark):
    timestamps_df = df_from_columns(
        contrary_spark,
        at=[
            make_timestamp(31, microseconds=-1),
            make_timestamp(31),
            make_timestamp(-20_000, hours=23),
        ],
    )
    assert collect_tuples(timestamps_df.select(utc_day("at"), utc_month("at"))) == [
        (date(2024, 1, 31), date(2024, 1, 1)),
        (date(2024, 2, 1), date(2024, 2, 1)),
        (date(1969, 3, 30), date(1969, 3, 1)),
    ]
