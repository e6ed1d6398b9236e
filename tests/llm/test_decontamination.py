"""Tests for decontamination, comparing the suffix automaton with a brute-force n-gram search."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlake.llm.decontamination import find_contamination, remove_contamination
from crashlake.llm.queries import benchmark_contamination
from crashlake.llm.suffix_automaton import build_automaton
from crashlake.scratch import get_scratch_root
from crashlake.specs import spec_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    parquet_file_mtimes,
    df_from_columns,
    local_path,
    collect_tuples,
)

QUESTION = "Which of the twelve rivers runs north, and why does it freeze?"
ITEMS = {
    "item_id": [10, 9, 9, 7, 8, None],
    "text": [QUESTION, QUESTION, "Größe zählt", None, "?!", "lost name"],
}

word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(word_lists, st.integers(1, 5)), max_size=5), word_lists)
def test_automaton_finds_all_ngram_occurrences(benchmark, text):
    items = [
        (item, words, min(width, len(words)))
        for item, (words, width) in enumerate(benchmark)
    ]
    automaton = build_automaton(items)
    matches = automaton.leaks(text)
    assert {
        (start, end, item)
        for start, end, state in matches
        for item in automaton.windows[state][end - start]
    } == {
        (start, start + width, item)
        for item, words, width in items
        for offset in range(len(words) - width + 1)
        for start in range(len(text))
        if words and text[start : start + width] == words[offset : offset + width]
    }


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 40])
def test_counts_and_removes_contamination_regardless_of_benchmark_sharding(
    spark, max_automaton_bytes
):
    nine_words, ten_words = (" ".join(QUESTION.split()[1 : 1 + n]) for n in (9, 10))
    expected = {
        f"Ö, {QUESTION.upper()} End": (14, 12, ["10", "9"], "Ö, …? End"),
        f"x {nine_words} y": (11, 0, [], f"x {nine_words} y"),
        f"x {ten_words}\ngröße_zählt y": (14, 12, ["10", "9"], "x … y"),
        "GRÖSSE zählt; lost-name": (4, 2, [""], "GRÖSSE zählt; …"),
        f"{random_text(1, 30_000)} {QUESTION}": (
            30_012,
            12,
            ["10", "9"],
            f"{random_text(1, 30_000)} …?",
        ),
        "": (0, 0, [], ""),
        None: (0, 0, [], None),
    }
    docs = with_clashing_columns(documents_from_texts(spark, [*expected, *expected]))
    result = find_contamination(
        docs, df_from_columns(spark, **ITEMS), max_automaton_bytes=max_automaton_bytes
    )
    rows = collect_tuples(
        result.select("text", "n_words", "n_hit", "item_ids", "clean_text")
    )
    assert len(rows) == 2 * len(expected) and all(
        expected[text] == tuple(rest) for text, *rest in rows
    )


def test_sharded_benchmark_does_not_materialize_corpus(contrary_spark):
    texts = [
        f"{random_text(1, 60_000)} {QUESTION}",
        random_text(2, 60_000),
        *["lost name, größe zählt"] * 300,
    ]
    scratch = local_path(get_scratch_root(contrary_spark))
    files_before = parquet_file_mtimes(str(scratch))
    benchmark = df_from_columns(contrary_spark, **ITEMS)
    result = find_contamination(
        documents_from_texts(contrary_spark, texts), benchmark, max_automaton_bytes=40
    )
    assert dict(collect_tuples(result.select("doc_id", "n_hit"))) == dict(
        enumerate([12, 0, *[4] * 300])
    )
    bytes_written = sum(
        (scratch / name).stat().st_size
        for name in parquet_file_mtimes(str(scratch)).keys() - files_before.keys()
    )
    assert 0 < bytes_written < len(texts[0]) / 10


def test_coverage_threshold_detects_partial_match_of_short_item(spark):
    docs = documents_from_texts(
        spark, ["the twelve rivers runs north and", "the twelve rivers runs north"]
    )
    result = find_contamination(
        docs, df_from_columns(spark, item_id=[1], text=[QUESTION]), item_coverage=0.5
    )
    assert dict(collect_tuples(result.select("doc_id", "n_hit"))) == {0: 6, 1: 0}


def test_removal_creates_no_new_matches_and_preserves_clean_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(1)} lost {QUESTION} name",
        f"Quiz: {QUESTION}",
    ]
    docs = with_clashing_columns(documents_from_texts(spark, texts))
    benchmark = df_from_columns(spark, **ITEMS)
    cleaned = remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert dict(collect_tuples(cleaned.select("doc_id", "text"))) == dict(
        enumerate([*EDGE_CASE_TEXTS, f"{random_text(1)} lost …? name"])
    )
    assert find_contamination(cleaned, benchmark).filter("n_hit > 0").count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(spec_sql("benchmark_contamination")))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, small_dir).toArrow(), expected)
