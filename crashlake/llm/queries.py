"""Queries that run the corpus operators with production settings on full tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    to_json,
)

from crashlake.llm.chat import format_chats, link_quotations
from crashlake.llm.credentials import BASE_KINDS, WEAK_KINDS, find_secrets
from crashlake.llm.decontamination import find_contamination
from crashlake.llm.embedding_dedup import cluster_embeddings
from crashlake.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from crashlake.llm.pii import find_pii, label_by_patterns, train_tagger
from crashlake.llm.pii_patterns import KINDS
from crashlake.llm.quality import classify_quality
from crashlake.llm.rows import read_corpus, text_bytes, text_hash
from crashlake.llm.sharding import assign_shards, record_size
from crashlake.llm.simhash import cluster_by_simhash
from crashlake.llm.spans import summarise_spans
from crashlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    mine_url_rules,
    build_site_rules,
    url_tokens,
)

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

N_SHARDS = 24

SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# Pages are unlabelled. These seed words label a host as unwanted, and rule mining finds co-occurring tokens.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the word count of ``docs``, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of its language's trusted documents, and a keep flag."""
    return classify_quality(
        read_corpus(spark, data_dir), trusted_documents(spark, data_dir)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus(spark, data_dir))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched spans and benchmark items."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("hit_spans").alias("hit_spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix takes from each document, along with its source's target."""
    return plan_production_mix(read_corpus(spark, data_dir)).report()


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by byte size."""
    checksum = crc32(text_bytes()).alias("text_crc32")
    records = read_corpus(spark, data_dir).select(
        "doc_id", record_size(), checksum, text_hash()
    )
    sharded = assign_shards(records, N_SHARDS, size=col("size"), group=col("digest"))
    null_grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        null_grown_shard,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using patterns and a tagger trained on the pattern matches."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return summarise_spans(
        find_pii(docs, train_tagger(label_by_patterns(docs))), list(KINDS)
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document, along with the weaker matches that complete a credential."""
    return summarise_spans(
        find_secrets(read_corpus(spark, data_dir).select("doc_id", "text")),
        BASE_KINDS,
        WEAK_KINDS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from unwanted hosts."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    has_unwanted_host = arrays_overlap(
        url_tokens(), lit([f"host:{word}" for word in UNWANTED_HOST_WORDS])
    )
    mined_rules = mine_url_rules(pages.withColumn("blocked", has_unwanted_host))
    return filter_urls(pages, build_site_rules(spark, SITE_RULES), mined_rules).drop(
        "url"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and the smallest id in its cluster."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a list of messages in reply order, with quoted text removed."""
    return format_chats(link_quotations(read_corpus(spark, data_dir, "conversations")))
