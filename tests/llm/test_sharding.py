"""Tests for sharding invariants: no lost rows, contiguous slots, balanced sizes and co-located duplicates."""

import zlib
from collections import Counter

import pytest
from pyarrow import parquet

from crashlake.llm.queries import shard_documents
from crashlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_from_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import bag


def assert_contiguous_slots(sharded):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


def test_hot_key_is_split_across_shards_and_small_groups_are_colocated(
    spark, contrary_spark
):
    texts = [random_text(i // 2, 1 + i % 40 // 2) for i in range(12_000)] + [
        random_text("hot", 10)
    ] * 6_000
    sharded = assign_shards(documents_from_texts(spark, texts), 6)
    assert bag(sharded) == bag(
        assign_shards(documents_from_texts(contrary_spark, texts).repartition(5), 6)
    )

    sharded = sharded.toPandas()
    assert_contiguous_slots(sharded)
    sizes = (sharded.text.str.len() + 8).groupby(sharded.shard).sum()
    assert list(sizes.index) == list(range(6)) and list(sizes) == pytest.approx(
        [sizes.mean()] * 6, rel=1 / 32
    )
    n_shards = sharded.groupby("text").shard.nunique()
    assert list(n_shards[n_shards > 1].index) == [random_text("hot", 10)]


@pytest.mark.parametrize("n_shards", [1, 100])
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, n_shards):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    write_shards(assign_shards(docs, n_shards), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(stored.drop("shard", "slot")) == bag(docs.drop("shard"))
    assert_contiguous_slots(stored.toPandas())
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = parquet.ParquetFile(file).read()["slot"].to_pylist()
        assert (
            slots == sorted(slots)
            and int(file.parent.name.removeprefix("shard=")) < n_shards
        )


def test_query_balances_shards_by_bytes_and_checksums_full_text(spark, medium_dir):
    sharded = shard_documents(spark, medium_dir).toPandas()
    texts = (
        parquet.read_table(f"{medium_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in texts.str.encode("utf-8").items()
    )
    assert Counter(zip(sharded.doc_id, sharded["size"], sharded.text_crc32)) == expected
    assert_contiguous_slots(sharded)
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24 and (sizes - sizes.mean()).abs().max() <= sharded["size"].max()
    )
    duplicate_groups = sharded.groupby("text_crc32").agg(
        total=("size", "sum"), n_shards=("shard", "nunique")
    )
    assert (
        duplicate_groups[duplicate_groups.total <= sharded["size"].max()].n_shards == 1
    ).all()
