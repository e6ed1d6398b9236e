"""End-to-end tests for the pipeline and queries: injected defects, resuming, edge-case rows and empty input."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import assert_true, col, isnull, lit

from corpus_pipeline import STAGES, build_shards, run
from crashlake.llm import queries
from crashlake.llm.rows import read_corpus
from crashlake.scratch import get_scratch_root
from crashlake.sources.filesystem import list_subfolders
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import bag

QUERIES = [
    query
    for query in vars(queries).values()
    if inspect.isfunction(query)
    and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]

ITEM = random_text("item", 25).rstrip(",.")
ORIGINAL = random_text("original", 1500)
CLEAN = [make_document(doc_id, random_text(doc_id, 120)) for doc_id in range(60)] + [
    make_document(60, ORIGINAL)
]
# Synthetic defects: an exact duplicate, a near duplicate, corrupted text, and clean text containing a benchmark passage.
INJECTED_TEXTS = [
    ORIGINAL,
    f"{ORIGINAL} thing",
    random_text(1).upper().replace(" ", "!! "),
    f"{random_text(70, 120)} {ITEM}",
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = CLEAN + [
        make_document(70 + i, text) for i, text in enumerate(INJECTED_TEXTS)
    ]
    parquet.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), data_dir / "documents.parquet"
    )
    parquet.write_table(
        pa.table({"doc_id": range(32), "quality": [1] * 30 + [0, None]}),
        data_dir / "labels.parquet",
    )
    parquet.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_removes_injected_defects_and_shards_clean_documents(
    spark, planted_dir
):
    existing_tables = set(list_subfolders(spark, get_scratch_root(spark)))
    sharded = run(spark, planted_dir).collect()
    assert (
        len(set(list_subfolders(spark, get_scratch_root(spark))) - existing_tables) == 1
    )
    expected = {row["doc_id"]: row["text"] for row in CLEAN} | {
        73: f"{random_text(70, 120)} …"
    }
    assert {row.doc_id: row.text for row in sharded} == expected
    assert set(Counter(row.doc_id for row in sharded).values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)


def test_failed_build_resumes_after_last_completed_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    calls = Counter()

    def first_stage(spark, docs, data_dir):
        calls["first"] += 1
        return docs.filter("doc_id < 50")

    def fail_once(spark, docs, data_dir):
        calls["second"] += 1
        return docs.filter(
            isnull(
                assert_true((col("doc_id") < 40) | lit(calls["second"] > 1), "stopped")
            )
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [("first", first_stage), ("second", fail_once), STAGES[-1]],
    )
    with pytest.raises(Exception, match="stopped"):
        build_shards(spark, planted_dir, str(tmp_path))
    output_dir = build_shards(spark, planted_dir, str(tmp_path))
    assert build_shards(spark, planted_dir, str(tmp_path)) == output_dir and calls == {
        "first": 1,
        "second": 2,
    }
    assert sorted(
        row.doc_id for row in spark.read.parquet(output_dir).collect()
    ) == list(range(50))
    assert list_subfolders(spark, output_dir) == sorted(
        f"shard={shard}" for shard in range(queries.N_SHARDS)
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_preserves_schema_and_handles_edge_cases_and_empty_input(
    spark, planted_dir, name, stage
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    added_columns = ["shard", "slot"] if name == "sharding" else []
    result = stage(spark, docs, planted_dir).drop(*added_columns)
    assert result.dtypes == docs.drop(*added_columns).dtypes
    assert set() < bag(result).keys() <= bag(docs.drop(*added_columns)).keys()
    assert stage(spark, docs.limit(0), planted_dir).count() == 0


@pytest.mark.parametrize("n_rows", [0, 2])
def test_every_query_handles_empty_tables_and_all_null_rows(
    spark, small_dir, tmp_path, n_rows
):
    for table in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        schema = read_corpus(spark, small_dir, table).limit(0).toArrow().schema
        parquet.write_table(
            pa.Table.from_pylist([{}] * n_rows, schema), tmp_path / f"{table}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda query: (query.__name__, len(query(spark, str(tmp_path)).collect())),
            QUERIES,
        )
    count_overrides = {
        "embedding_duplicates": n_rows // 2,
        "threaded_chats": n_rows // 2,
        "trusted_documents": 0,
    }
    assert (
        dict(row_counts)
        == {query.__name__: n_rows for query in QUERIES} | count_overrides
    )
