"""PII detection using regex patterns and a character-level BiLSTM-CRF.

Patterns detect the unambiguous cases. The tagger adds spans that they miss or truncate, such as an email
address with accents or ``[at]``, or a phone number without a country code. It processes each text in
overlapping windows, whose predictions are then merged across the whole text. Detection needs no shuffle.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, pandas_udf, pmod, xxhash64

from crashlake.llm.lstm_crf import (
    OUTSIDE_TAG,
    Tagger,
    decode,
    emissions,
    fit,
    encode_text,
)
from crashlake.llm.pii_patterns import KINDS, Span, is_valid, find_candidate_spans
from crashlake.llm.rows import PACKED_COLUMNS, pack_columns, valid_utf8_text
from crashlake.llm.spans import SPANS_TYPE
from crashlake.scratch import pin, scratch_scope
from crashlake.sources.filesystem import read_text, write_text

WINDOW_SIZE = 384
WINDOW_OVERLAP = 48
WINDOWS_PER_BATCH = 1_024

# Length of a training excerpt, and the sample limit for each PII kind and for background text.
EXCERPT_LENGTH = 80
MAX_EXAMPLES_PER_KIND = 1_500

_LABELS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_NAME_END = re.compile(r"\w*\Z")

# Matches spans in a window's tags encoded as bytes. The matching capture group identifies the PII kind.
_TAG_RUNS = re.compile(
    b"|".join(
        b"([%c%c]%c*)" % (tag, tag + 1, tag + 1) for tag in range(1, 2 * len(KINDS), 2)
    )
)


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return ``text`` with all pattern matches as ``spans``, to use as weak labels for unlabelled data.

    Email spans are extended to the start of the word, even when the pattern stops at an accented letter.
    """

    def to_label(text: str, span: Span) -> dict:
        prefix_match = _NAME_END.search(
            text, max(0, span.start - EXCERPT_LENGTH // 2), span.start
        )
        return (
            span._replace(start=prefix_match.start()) if span.kind == "email" else span
        )._asdict()

    @pandas_udf(_LABELS_SCHEMA)
    def label_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [to_label(text, span) for span in find_candidate_spans(text)]
                for text in texts
            ],
            dtype=object,
        )

    return docs.select("text", label_texts(valid_utf8_text()).alias("spans"))


def train_tagger(
    labelled_docs: DataFrame,
    max_examples_per_kind: int = MAX_EXAMPLES_PER_KIND,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans`` (``kind``, ``start``, ``end``). Each kind must be in ``KINDS``.

    Excerpts are extracted from all rows, and up to ``max_examples_per_kind`` are collected for each kind and for
    background text. Spans are augmented with an alternative format. Null texts and labels are treated as empty,
    and excerpts are deduplicated. With empty input, the tagger predicts no spans.
    """
    rng = Random(seed)
    sample = _sample_training_examples(labelled_docs, max_examples_per_kind, seed)
    examples = [(row.text, [Span(*span) for span in row.spans]) for row in sample]
    examples += [_augment_excerpt(text, spans, rng) for text, spans in examples]
    symbols, tags = np.zeros((2, EXCERPT_LENGTH, len(examples)), np.uint8)
    for index, (text, spans) in enumerate(examples):
        symbols[: len(text), index] = encode_text(text[:EXCERPT_LENGTH])
        for kind, start, end in spans:
            begin_tag = 2 * list(KINDS).index(kind) + 1
            tags[max(start, 0) : end, index] = begin_tag + 1
            tags[max(start, 0) : max(start + 1, 0), index] = begin_tag
    return fit(symbols, tags, len(KINDS), seed=seed)


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Save the weights as one small JSON file, so other corpora can be scanned consistently without retraining."""
    write_text(
        spark,
        path,
        json.dumps(
            {name: weights.tolist() for name, weights in tagger._asdict().items()}
        ),
    )


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    if not (weights_json := read_text(spark, path)):
        raise FileNotFoundError(f"There is no tagger at {path}")
    return Tagger(
        **{
            name: np.array(weights, np.float32)
            for name, weights in json.loads(weights_json).items()
        }
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the PII detected in ``text``, replacing any existing column of that name.

    Base spans are the validated pattern matches. Predicted spans go through the same validation and are added
    unless contained in a base span. Null and empty texts have no spans. Each result depends only on the row's
    text, regardless of length, so duplicate rows get identical spans. When predicted spans overlap, the one with
    higher confidence is kept, with ties going to the earlier span.
    """

    @pandas_udf(SPANS_TYPE)
    def detect_spans(texts: pd.Series) -> pd.Series:
        predictions = _predict_window_spans(tagger, list(texts))
        return pd.Series(
            [
                _build_findings(text, predictions[index])
                for index, text in enumerate(texts)
            ],
            dtype=object,
        )

    with_spans = docs.select(
        pack_columns(docs, replaced=["spans"]),
        detect_spans(valid_utf8_text()).alias("spans"),
    )
    return with_spans.select(PACKED_COLUMNS, "spans")


def _sample_training_examples(
    labelled_docs: DataFrame, max_per_kind: int, seed: int
) -> list[Row]:
    def extract_batch_excerpts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                row
                for text, labels in zip(batch["text"], batch["spans"])
                for row in _extract_excerpts(text, labels)
            ]
            yield pd.DataFrame(rows, columns=["kind", "text", "spans"], dtype=object)

    texts = labelled_docs.select(
        valid_utf8_text().alias("text"), coalesce("spans", array()).alias("spans")
    )
    sample_key = pmod(xxhash64(lit(seed), "text"), lit(1 << 53)) / float(1 << 53)
    with scratch_scope():
        excerpts = pin(
            texts.mapInPandas(
                extract_batch_excerpts,
                f"kind string, text string, spans {_LABELS_SCHEMA}",
            ).distinct()
        )
        sample = []
        for kind, n_excerpts in sorted(excerpts.groupBy("kind").count().collect()):
            candidates = excerpts.where(
                (col("kind") == kind) & (sample_key < 2 * max_per_kind / n_excerpts)
            )
            sample += (
                candidates.orderBy(sample_key, "spans").limit(max_per_kind).collect()
            )
        return sample


def _extract_excerpts(
    text: str, labels: Iterable[dict]
) -> Iterator[tuple[str, str, list[dict]]]:
    """Yield an excerpt around each span and one at a random offset, each with the spans that overlap it."""
    rng = Random(text[:EXCERPT_LENGTH])
    spans = sorted((label["start"], label["end"], label["kind"]) for label in labels)
    starts = [start for start, *_ in spans]
    max_ends = list(accumulate((end for _, end, _ in spans), max))
    offsets = [
        (kind, start - rng.randint(0, max(0, EXCERPT_LENGTH - 12 - end + start)))
        for start, end, kind in spans
    ]
    for excerpt_kind, offset in [
        *offsets,
        ("", rng.randint(-EXCERPT_LENGTH // 2, len(text))),
    ]:
        offset = max(0, offset)
        candidates = spans[
            bisect_right(max_ends, offset) : bisect_left(
                starts, offset + EXCERPT_LENGTH
            )
        ]
        relative_spans = [
            Span(kind, start - offset, end - offset)._asdict()
            for start, end, kind in candidates
            if end > offset
        ]
        yield excerpt_kind, text[offset : offset + EXCERPT_LENGTH], relative_spans


def _augment_excerpt(
    text: str, spans: list[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Randomly reformat the PII in an excerpt and return the new text and spans. ``spans`` must be sorted by start."""
    new_text, new_spans, cursor = "", [], 0
    for kind, start, end in spans:
        if start < 0:
            new_text = text[:end]
            new_spans = [Span(kind, start, end)]
            cursor = end
        elif start >= cursor:
            new_text += text[cursor:start]
            replacement = re.sub(*rng.choice(KINDS[kind].respellings), text[start:end])
            new_spans.append(
                Span(kind, len(new_text), len(new_text) + len(replacement))
            )
            new_text, cursor = new_text + replacement, end
    return new_text + text[cursor:], new_spans


def _split_into_windows(text: str) -> np.ndarray:
    stride = WINDOW_SIZE - WINDOW_OVERLAP
    padded = np.zeros(
        max(1, -((WINDOW_OVERLAP - len(text)) // stride)) * stride + WINDOW_OVERLAP,
        np.uint8,
    )
    padded[: len(text)] = encode_text(text)
    return sliding_window_view(padded, WINDOW_SIZE)[::stride]


def _predict_window_spans(
    tagger: Tagger, texts: Sequence[str]
) -> dict[int, list[tuple[Span, float]]]:
    """Return per-window predicted spans and their score margins over the outside tag, keyed by text index.

    A span entirely in the outer half of an overlap is left to the adjacent window, which has more context for it.
    """
    windows_by_text = [_split_into_windows(text) for text in texts]
    windows = np.concatenate([np.empty((0, WINDOW_SIZE), np.uint8), *windows_by_text])
    first_window_indices = np.cumsum([0, *map(len, windows_by_text)])
    predictions = defaultdict(list)
    for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
        scores = emissions(
            tagger, windows[batch_start : batch_start + WINDOWS_PER_BATCH].T
        )
        tags = decode(tagger, scores)
        for window in np.flatnonzero(tags.any(axis=0)):
            text_index = (
                int(
                    np.searchsorted(
                        first_window_indices, batch_start + window, side="right"
                    )
                )
                - 1
            )
            window_in_text = int(
                batch_start + window - first_window_indices[text_index]
            )
            text_length = len(texts[text_index])
            offset = window_in_text * (WINDOW_SIZE - WINDOW_OVERLAP)
            core_start = WINDOW_OVERLAP // 2 if window_in_text else 0
            core_end = (
                WINDOW_SIZE - WINDOW_OVERLAP // 2
                if window_in_text + 1 < len(windows_by_text[text_index])
                else text_length - offset
            )
            for run in _TAG_RUNS.finditer(tags[:, window].tobytes()):
                start, end = run.span()
                if end > core_start and start < core_end:
                    positions = np.arange(start, end)
                    margin = (
                        scores[positions, tags[positions, window], window]
                        - scores[positions, OUTSIDE_TAG, window]
                    ).sum()
                    span = Span(
                        list(KINDS)[run.lastindex - 1],
                        offset + start,
                        min(offset + end, text_length),
                    )
                    predictions[text_index].append((span, float(margin)))
    return predictions


def merge_window_spans(
    text: str, predictions: Iterable[tuple[Span, float]]
) -> list[Span]:
    """Merge (span, confidence) predictions from overlapping windows into disjoint, valid spans.

    Overlapping predictions of the same kind are treated as one span split by a window boundary. Spans that
    begin or end inside a word or number are dropped.
    """
    merged: list[tuple[Span, float]] = []
    for span, margin in sorted(predictions):
        if (
            merged
            and (last := merged[-1][0]).kind == span.kind
            and span.start < last.end
        ):
            merged[-1] = last._replace(end=max(last.end, span.end)), max(
                merged[-1][1], margin
            )
        else:
            merged.append((span, margin))

    selected: list[tuple[Span, float]] = []
    for span, margin in sorted(merged, key=lambda prediction: prediction[0].start):
        adjacent_chars = (
            text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
        )
        if any(
            char.isascii() and char.isalnum() for char in adjacent_chars
        ) or not is_valid(text, span):
            continue
        if not selected or selected[-1][0].end <= span.start:
            selected.append((span, margin))
        elif margin > selected[-1][1]:
            selected[-1] = span, margin
    return [span for span, _ in selected]


def _build_findings(text: str, predictions: list[tuple[Span, float]]) -> list[dict]:
    base_spans = sorted(
        (span for span in find_candidate_spans(text) if is_valid(text, span)),
        key=lambda span: span.start,
    )
    starts = [span.start for span in base_spans]
    max_ends = [0, *accumulate((span.end for span in base_spans), max)]
    tagger_spans = [
        span
        for span in merge_window_spans(text, predictions)
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    findings = [span._asdict() | {"base": True} for span in base_spans] + [
        span._asdict() | {"base": False} for span in tagger_spans
    ]
    return sorted(findings, key=lambda span: span["start"])
