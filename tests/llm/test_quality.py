"""Tests for perplexity against a reference Kneser-Ney model, and for the quality filter on unseen text."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from crashlake.llm.kneser_ney import FALLBACK_DISCOUNTS, compute_ngram_probabilities
from crashlake.llm.quality import SLACK_NATS, classify_quality, drop_low_quality
from crashlake.llm.queries import perplexity_quality
from crashlake.llm.rows import read_corpus, text_or_empty
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import bag, df_from_columns, collect_tuples


def extract_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def quantile_of(values, share):
    return sorted(values)[math.ceil(share * len(values)) - 1]


class ReferenceNgramModel:
    """Kneser-Ney n-gram model that recursively interpolates with the next lower-order model."""

    def __init__(self, counts, order):
        self.counts = counts
        self.lower = (
            ReferenceNgramModel(Counter(ngram[1:] for ngram in counts), order - 1)
            if order > 1
            else None
        )
        n = Counter(counts.values())
        self.discounts = [0, *FALLBACK_DISCOUNTS]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts = [0, *estimates] if min(estimates) > 0 else self.discounts
        self.totals, self.reserved = Counter(), Counter()
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.reserved[ngram[:-1]] += self.discounts[min(count, 3)]

    def probability(self, ngram):
        lower_prob = self.lower.probability(ngram[1:]) if self.lower else 1 / 256
        count = self.counts[ngram]
        if not self.totals[ngram[:-1]]:
            return lower_prob
        return (
            count
            - self.discounts[min(count, 3)]
            + self.reserved[ngram[:-1]] * lower_prob
        ) / self.totals[ngram[:-1]]


def test_perplexities_match_out_of_fold_reference_model(any_spark):
    docs = documents(any_spark, EDGE_CASE_DOCUMENTS)
    trusted_ids = {*range(25), 200}
    order = 4
    rows = collect_tuples(
        docs.select("doc_id", "text", "lang", pmod(F.hash(text_or_empty()), lit(2)))
    )
    counts = defaultdict(Counter)
    for doc_id, text, lang, fold in rows:
        counts[lang, 1 - fold].update(
            extract_ngrams(text, order) if doc_id in trusted_ids else []
        )
    models = {
        (lang, fold): ReferenceNgramModel(counts[lang, fold], order)
        for lang in ("en", None)
        for fold in (0, 1)
    }
    assert any(
        model.discounts[1:] != list(FALLBACK_DISCOUNTS) for model in models.values()
    )

    expected = []
    for doc_id, text, lang, fold in rows:
        ngrams = Counter(extract_ngrams(text, order))
        neg_log_likelihood = -sum(
            n * math.log(models[lang, fold].probability(ngram))
            for ngram, n in ngrams.items()
        )
        expected.append(
            (
                repr(doc_id),
                ngrams.total(),
                math.exp(neg_log_likelihood / ngrams.total()),
            )
        )
    classified = classify_quality(
        docs,
        df_from_columns(any_spark, doc_id=[*trusted_ids, *trusted_ids, None]),
        order,
        block_bytes=100_000,
    )
    actual = sorted(
        (repr(row.doc_id), row.n_symbols, row.perplexity)
        for row in classified.collect()
    )
    assert actual == [
        (*row[:2], pytest.approx(row[2], rel=1e-5)) for row in sorted(expected)
    ]


def test_probabilities_sum_to_one_for_each_context(spark):
    counts = Counter(extract_ngrams(random_text(0, 400), 3))
    counts.update(
        {
            context + bytes([byte]): 0
            for context in (b"th", b"zh", b"zz")
            for byte in range(256)
        }
    )
    counts_df = df_from_columns(
        spark,
        model=[0] * len(counts),
        gram=map(int.from_bytes, counts),
        count=counts.values(),
    )
    probabilities = dict(
        collect_tuples(
            compute_ngram_probabilities(counts_df, ["model"], 3).drop("model")
        )
    )
    for context in (b"th", b"zh", b"zz"):
        assert sum(
            probabilities[int.from_bytes(context) * 256 + byte] for byte in range(256)
        ) == pytest.approx(1)


def test_filter_keeps_unseen_prose_and_drops_low_quality_text_per_language(spark):
    clean = [
        make_document(n, random_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 60)
    ]
    unclassifiable = [make_document(500, "#!? " * 50, "xx"), make_document(501, "Ok.")]
    # Deliberately corrupted, mislabelled or empty.
    bad_texts = [
        random_text(1).upper(),
        random_text(2).replace(" ", " | "),
        random_text(3, lang="de"),
        "",
        None,
    ]
    docs = documents(
        spark,
        [
            *clean,
            *unclassifiable,
            *(make_document(600, text) for text in bad_texts),
            make_document(600, random_text(600)),
        ],
    )
    filtered = drop_low_quality(
        with_clashing_columns(docs), df_from_columns(spark, doc_id=range(60))
    )
    assert bag(filtered) == bag(
        with_clashing_columns(
            documents(
                spark, [*clean, *unclassifiable, make_document(600, random_text(600))]
            )
        )
    )


def test_query_agrees_with_labels_and_calibrates_thresholds_on_trusted_documents(
    spark, medium_dir
):
    classified = (
        perplexity_quality(spark, medium_dir)
        .join(read_corpus(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    keep_rate = classified.groupby("quality").keep.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.25
    trusted = classified[classified.quality == 1]
    quantiles = trusted.groupby("lang").perplexity.transform(quantile_of, 0.95)
    factor = max(
        1,
        quantile_of(
            trusted.perplexity
            / quantiles
            / (SLACK_NATS / trusted.n_symbols).map(math.exp),
            0.99,
        ),
    )
    assert (trusted.groupby("lang").threshold.nunique() == 1).all()
    assert list(trusted.threshold) == pytest.approx(list(factor * quantiles), rel=2e-3)


def test_long_corrupted_text_slightly_above_perplexity_quantile_is_dropped(spark):
    # Synthetic corruption: uppercase every nth word.
    words = random_text("junk", 2000).split()
    corrupted_texts = [
        " ".join(word if n % step else word.upper() for n, word in enumerate(words))
        for step in (15, 30, 60)
    ]
    texts = [*(random_text(n, 150) for n in range(60)), *corrupted_texts]
    docs = documents(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )
    classified = classify_quality(
        docs, df_from_columns(spark, doc_id=range(60))
    ).toPandas()
    clean = classified[classified.doc_id < 60]
    corrupted = classified[classified.doc_id >= 60]
    assert corrupted.perplexity.min() < 1.5 * quantile_of(clean.perplexity, 0.95)
    assert clean.keep.all() and not corrupted.keep.any()
