"""Perplexity-based quality filter using per-language Kneser-Ney models trained on trusted text.

Texts are split into two folds by hash, and each fold is scored by a model trained on the other fold's
trusted documents. This prevents leakage and lets every trusted document be used for both training and
calibration.

The model stays distributed. Documents are partitioned into blocks of bounded size; each block's distinct
n-grams are joined to the count tables, and the probabilities are shuffled back to the block. A frequent
n-gram thus costs one row per block instead of one per occurrence. Texts are compressed and shuffled once.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    pandas_udf,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from crashlake.llm.kneser_ney import (
    ALPHABET_SIZE,
    MAX_ORDER,
    compute_ngram_probabilities,
)
from crashlake.llm.rows import PACKED_COLUMNS, pack_columns, text_bytes, text_or_empty
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.ordered import scan_groups, sum_before
from crashlake.scratch import pin

NGRAM_ORDER = 5
QUANTILE = 0.95
TOLERANCE = 1.0

# Thresholds are raised above the quantile only as far as needed to keep this fraction of trusted documents.
MIN_KEEP_RATE = 0.99

# Total surprisal allowed per document above its language's threshold: roughly that of two long numbers.
# This protects short texts, whose perplexity is sensitive to a single word, and barely affects long ones.
SLACK_NATS = 128.0

# A language with fewer trusted documents than this in either fold gets no threshold.
MIN_TRUSTED_DOCS = 3

# Average text size per block. Small corpora use smaller blocks to keep all cores busy.
BLOCK_BYTES = 32 << 20
MIN_BLOCK_BYTES = 1 << 20
BLOCKS_PER_CORE = 4

# Resolution of the log-perplexity histogram used to compute quantiles.
BINS_PER_NAT = 1000

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"

_MODEL_KEY = ["language", "fold"]

# Maximum number of n-grams a task materializes at once. May be exceeded by up to one text segment.
_CHUNK_SIZE = 1 << 18


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = NGRAM_ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Classify each row of ``docs`` (``doc_id``, ``lang``, ``text``); ``trusted`` lists known-good ``doc_id`` values.

    Returns ``doc_id``, ``lang``, ``n_symbols``, the per-symbol ``perplexity``, the language's ``threshold``
    and ``keep``. A document is kept unless it exceeds the threshold by more than ``SLACK_NATS`` in total. The
    threshold is the ``quantile`` of the language's trusted perplexities, multiplied by a factor shared by all
    languages: ``tolerance``, raised if necessary to the smallest value that keeps ``MIN_KEEP_RATE`` of the
    trusted documents. To train on additional text, add it to both ``docs`` and ``trusted``.

    Null and empty texts are scored on the end marker alone and never kept. A null ``lang`` is its own language.
    A language with too few trusted documents has a null threshold and keeps all non-empty texts. Identical texts
    in one language get the same result. Duplicate rows are each counted and returned. Other columns are not read.
    """
    return _classify_documents(
        docs, trusted, order, quantile, tolerance, block_bytes
    ).drop("digest")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_quality`` keeps under ``settings``, preserving all columns."""
    rejected = (
        _classify_documents(docs, trusted, **settings)
        .where(~col("keep"))
        .select("doc_id", "digest")
        .distinct()
    )
    packed = docs.select("doc_id", _content_hash(), pack_columns(docs))
    return lookup_join(packed, rejected, ["doc_id", "digest"], "left_anti").select(
        PACKED_COLUMNS
    )


def _content_hash() -> Column:
    return xxhash64(isnull("lang"), "lang", "text").alias("digest")


def _classify_documents(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = NGRAM_ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    model_key_cols = [
        xxhash64("lang").alias("language"),
        pmod(F.hash(text_or_empty()), lit(2)).alias("fold"),
    ]
    texts = docs.select(
        "doc_id", "lang", _content_hash(), *model_key_cols, text_bytes().alias("text")
    )
    scores = _compute_perplexities(texts, trusted.select("doc_id"), order, block_bytes)
    thresholds = pin(_compute_thresholds(scores.where("trusted"), quantile, tolerance))
    with_thresholds = skew_aware_join(
        scores, (thresholds, ["lang"]), spread_by="doc_id", how="left"
    )
    excess_nats = zeroifnull(
        col("n_symbols") * log(col("perplexity") / col("threshold"))
    )
    keep = (col("n_symbols") > len(END)) & (excess_nats <= SLACK_NATS)
    return with_thresholds.select(
        "doc_id",
        "digest",
        "lang",
        "n_symbols",
        "perplexity",
        "threshold",
        keep.alias("keep"),
    )


def _compute_thresholds(
    scores: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute the perplexity threshold for each language.

    Values are first rounded up to bins because Spark's exact percentile keeps a count per distinct value.
    """

    def with_bin(df: DataFrame, nats: Column) -> DataFrame:
        return df.withColumn("bin", floor(nats * BINS_PER_NAT) + 1)

    def binned_quantile(fraction: float) -> Column:
        return (
            expr(f"percentile_disc({float(fraction)}) WITHIN GROUP (ORDER BY bin)")
            / BINS_PER_NAT
        )

    is_calibrated = least(F.sum("fold"), F.sum(1 - col("fold"))) >= MIN_TRUSTED_DOCS
    by_language = with_bin(scores, log("perplexity")).groupBy("lang")
    log_quantiles = pin(
        by_language.agg(when(is_calibrated, binned_quantile(quantile)).alias("level"))
    )
    non_empty_scores = skew_aware_join(
        scores.where(col("n_symbols") > len(END)),
        (log_quantiles, ["lang"]),
        spread_by="doc_id",
    )
    required_margin = log("perplexity") - col("level") - SLACK_NATS / col("n_symbols")
    margin = (
        with_bin(non_empty_scores, required_margin)
        .agg(binned_quantile(MIN_KEEP_RATE))
        .first()[0]
    )
    factor = tolerance if margin is None else max(tolerance, math.exp(margin))
    return log_quantiles.select("lang", (factor * exp("level")).alias("threshold"))


def _compute_perplexities(
    texts: DataFrame, trusted: DataFrame, order: int, block_bytes: int
) -> DataFrame:
    """Return a materialized DataFrame with each text's perplexity and trusted flag."""
    doc_sizes = pin(
        texts.select(
            "doc_id", *_MODEL_KEY, (length("text") + MAX_ORDER + 1).alias("size")
        )
    )
    block_ranges = pin(_assign_block_ranges(doc_sizes, block_bytes))

    def with_block(df: DataFrame) -> DataFrame:
        block = (
            (col("first_block") + pmod(F.hash("doc_id"), "n_blocks"))
            .cast("int")
            .alias("block")
        )
        return skew_aware_join(
            df, (block_ranges, _MODEL_KEY), spread_by="doc_id"
        ).select(*df.columns, block)

    @pandas_udf("binary")
    def compress_udf(raw_texts: pd.Series) -> pd.Series:
        return raw_texts.map(zstandard.ZstdCompressor().compress)

    trusted = pin(
        with_block(doc_sizes)
        .join(trusted, "doc_id", "left_semi")
        .select("block", "doc_id")
    )
    blocks = _repartition_round_robin(
        with_block(texts.withColumn("text", compress_udf("text")))
    )
    # Both passes reuse this shuffle. Partitions that are lost or do not fit in memory are refetched or recomputed.
    blocks.persist(StorageLevel.MEMORY_ONLY).count()
    try:
        log_probs = _compute_log_probabilities(blocks, trusted, order)
        scores = _score_blocks(blocks, log_probs, order)
        trusted_flags = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
        return pin(scores.join(trusted_flags, "doc_id", "left"))
    finally:
        blocks.unpersist()


def _assign_block_ranges(doc_sizes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each model ``n_blocks`` consecutive blocks for its texts, starting at ``first_block``."""
    bytes_per_core = (
        doc_sizes.agg(F.sum("size")).first()[0] or 0
    ) // doc_sizes.sparkSession.sparkContext.defaultParallelism
    block_bytes = min(
        block_bytes, max(MIN_BLOCK_BYTES, bytes_per_core // BLOCKS_PER_CORE)
    )
    block_counts = doc_sizes.groupBy(_MODEL_KEY).agg(
        ceil(F.sum("size") / block_bytes).alias("n_blocks")
    )
    return scan_groups(block_counts, [], _MODEL_KEY, first_block=sum_before("n_blocks"))


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Hash partitioning a few large groups would cause heavy skew."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    )


def _compute_log_probabilities(
    blocks: DataFrame, trusted: DataFrame, order: int
) -> DataFrame:
    """Compute the out-of-fold ``log_probability`` of each distinct n-gram in each block."""

    def count_block_ngrams(block: pa.Table, trusted_ids: pa.Table) -> pa.Table:
        is_trusted = pc.is_in(block["doc_id"], trusted_ids["doc_id"].combine_chunks())
        trusted_counts = _count_ngrams(block["text"].filter(is_trusted), order)
        counts = trusted_counts.add(
            0 * _count_ngrams(block["text"].filter(pc.invert(is_trusted)), order),
            fill_value=0,
        )
        key_cols = {
            name: pa.repeat(block[name][0], len(counts))
            for name in (*_MODEL_KEY, "block")
        }
        return pa.table(
            {
                **key_cols,
                "gram": counts.index.to_numpy(np.int64),
                "count": counts.to_numpy(np.int64),
            }
        )

    schema = "language bigint, fold int, block int, gram bigint, count bigint"
    ngrams = pin(
        blocks.groupBy("block")
        .cogroup(_repartition_round_robin(trusted).groupBy("block"))
        .applyInArrow(count_block_ngrams, schema)
    )
    probabilities = ngrams.join(
        compute_ngram_probabilities(
            _compute_out_of_fold_counts(ngrams), _MODEL_KEY, order
        ),
        [*_MODEL_KEY, "gram"],
    )
    return probabilities.select(
        "block", "gram", log("probability").cast("float").alias("log_probability")
    )


def _compute_out_of_fold_counts(ngrams: DataFrame) -> DataFrame:
    """Return, for each fold, the other fold's trusted n-gram counts plus its own unseen n-grams with count 0."""
    fold_sums = array(
        *[F.sum(when(col("fold") == fold, col("count"))) for fold in (0, 1)]
    )
    ngram_totals = ngrams.groupBy("language", "gram").agg(fold_sums.alias("sums"))
    per_fold = ngram_totals.select("*", posexplode("sums").alias("fold", "own"))
    out_of_fold = per_fold.withColumn("count", zeroifnull(get("sums", 1 - col("fold"))))
    return out_of_fold.where(isnotnull("own") | (col("count") > 0))


def _score_blocks(blocks: DataFrame, log_probs: DataFrame, order: int) -> DataFrame:
    id_cols = ["doc_id", "digest", "lang", "fold"]

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        ngram_index = pd.Index(lookup["gram"].to_numpy())
        block_log_probs = lookup["log_probability"].to_numpy()
        log_likelihoods = np.zeros(len(block))
        n_symbols = np.zeros(len(block), np.int64)
        for ngrams, text_indices in _iter_ngram_chunks(block["text"], order):
            log_likelihoods += np.bincount(
                text_indices,
                block_log_probs[ngram_index.get_indexer(ngrams)],
                len(block),
            )
            n_symbols += np.bincount(text_indices, minlength=len(block))
        results = {
            "n_symbols": n_symbols,
            "perplexity": np.exp(-log_likelihoods / n_symbols),
        }
        return pa.table({**{name: block[name] for name in id_cols}, **results})

    schema = blocks.select(
        *id_cols, lit(0).cast("bigint").alias("n_symbols"), lit(0.0).alias("perplexity")
    ).schema
    return (
        blocks.groupBy("block")
        .cogroup(_repartition_round_robin(log_probs).groupBy("block"))
        .applyInArrow(score_block, schema.toNullable())
    )


def _count_ngrams(texts: Iterable[pa.Scalar], order: int) -> pd.Series:
    def merge_counts(partial_counts: list[pd.Series]) -> pd.Series:
        return pd.concat(partial_counts).groupby(level=0, sort=False).sum()

    counts = pd.Series(index=pd.Index([], dtype=np.int64), dtype=np.int64)
    pending = []
    for ngrams, _ in _iter_ngram_chunks(texts, order):
        pending.append(pd.Series(ngrams).value_counts(sort=False))
        if sum(map(len, pending)) > max(_CHUNK_SIZE, len(counts)):
            counts = merge_counts([counts, *pending])
            pending = []
    return merge_counts([counts, *pending])


def _iter_ngram_chunks(
    texts: Iterable[pa.Scalar], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each symbol of the compressed texts, with its text index, in bounded chunks."""
    decompress = zstandard.ZstdDecompressor().decompress
    segments, text_indices, n_buffered = [], [], 0

    def build_chunk() -> tuple[np.ndarray, np.ndarray]:
        ngrams = np.concatenate(segments, dtype=np.int64) & (ALPHABET_SIZE**order - 1)
        return ngrams, np.repeat(text_indices, [len(segment) for segment in segments])

    for text_index, text in enumerate(texts):
        padded = BEGIN * MAX_ORDER + decompress(text.as_py()) + END
        byte_windows = np.ndarray(len(padded) - MAX_ORDER, ">i8", padded, strides=(1,))
        for start in range(0, len(byte_windows), _CHUNK_SIZE):
            segments.append(byte_windows[start : start + _CHUNK_SIZE])
            text_indices.append(text_index)
            if (n_buffered := n_buffered + len(segments[-1])) >= _CHUNK_SIZE:
                yield build_chunk()
                segments, text_indices, n_buffered = [], [], 0
    if segments:
        yield build_chunk()
