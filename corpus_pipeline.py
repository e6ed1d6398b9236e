"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. All stages except the last return the same columns.
To write the shards, run ``spark-submit corpus_pipeline.py --data-dir TABLES --out-dir CORPUS``.
"""

import argparse
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashlake.llm.decontamination import remove_contamination
from crashlake.llm.quality import drop_low_quality
from crashlake.llm.queries import N_SHARDS, plan_production_mix, trusted_documents
from crashlake.llm.rows import read_corpus
from crashlake.llm.sharding import assign_shards, write_shards
from crashlake.llm.simhash import drop_near_duplicates
from crashlake.scratch import pin_result, scratch_scope, unpin
from crashlake.session import build_session
from crashlake.sources.editions import VersionedFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or have high perplexity under a per-language model of trusted documents."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document is dropped, kept, or emitted twice with the same id."""
    return plan_production_mix(docs).documents(docs, numbered=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within it, balancing the shards by size in bytes."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("mix_sources", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = pin_result(partial(stage, spark, docs, sf_dir))
        if index:
            unpin(previous_docs)
    return docs


def build_shards(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Run the pipeline, checkpointing each stage under its name in ``out_dir``, and return the shard directory.

    Rerun with the same ``out_dir`` to resume after the last completed stage; use a new ``out_dir`` for new data.
    Each attempt writes to its own directory, so nothing is overwritten and partial output is never read.
    """
    current_path = f"{data_dir}/documents.parquet"
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{out_dir}/{name}")
        if not stage_output.history():
            attempt_id = uuid.uuid4().hex
            with scratch_scope():
                docs = stage(spark, spark.read.parquet(current_path), data_dir)
                if stage is shard:
                    write_shards(docs, f"{stage_output.root}/{attempt_id}")
                else:
                    docs.write.parquet(f"{stage_output.root}/{attempt_id}")
            stage_output.put_in_force(attempt_id)
        current_path = stage_output.current()
    return current_path


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards and print their folder."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out-dir",
        required=True,
        help="where each stage's result is kept; the same again to resume",
    )
    args = parser.parse_args()
    print(build_shards(build_session(), args.data_dir, args.out_dir))


if __name__ == "__main__":
    main()
