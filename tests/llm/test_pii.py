"""Tests for the PII tagger's numerics, its accuracy on unseen text, and the regex patterns. All PII is synthetic."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlake.llm.lstm_crf import (
    Tagger,
    decode,
    emissions,
    compute_loss_and_gradients,
    init_tagger,
)
from crashlake.llm.pii import (
    WINDOW_SIZE,
    find_pii,
    label_by_patterns,
    load_tagger,
    merge_window_spans,
    save_tagger,
    train_tagger,
)
from crashlake.llm.pii_patterns import KINDS, Span, is_valid, find_candidate_spans
from crashlake.llm.redaction import redact
from crashlake.llm.spans import summarise_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    format_spans,
    documents_from_texts,
    random_text,
    sha256,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_remainder(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + index % 2))))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
    )


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and not luhn_remainder(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def fake_pii(kind, seed):
    rng = random.Random(seed)
    digits = "".join(rng.choices("0123456789", k=15))
    return {
        "email": f"{random_text(seed, 1).strip(',.')}.{digits[:2]}@post{digits[2]}.example.org",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": digits + str(-luhn_remainder(digits + "0") % 10),
        "phone": f"+1 ({digits[:3]}) 555-{digits[3:7]}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        f"{random_text(n, 12)} {fake_pii(kind, n)} {random_text(-n, 12)}"
        for n, kind in enumerate(list(KINDS) * 150)
    ]
    return train_tagger(
        label_by_patterns(documents_from_texts(spark, texts + EDGE_CASE_TEXTS))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(*(param.astype(float) * 1.5 for param in init_tagger(2, 3, rng)))
    symbols = rng.integers(4, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 3, 0], [4, 4, 0, 0, 3, 4]]).T
    _, gradients = compute_loss_and_gradients(model, symbols, tags)
    for name, gradient in gradients._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_models = [
            model._replace(**{name: getattr(model, name) + sign * step})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            compute_loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_decode_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    model = init_tagger(1, 2, rng)._replace(transitions=rng.normal(size=(3, 3)))
    scores = rng.normal(size=(5, 3, 60)) + np.linspace(0, 4, 60) * np.array(
        [[1], [0], [0]]
    )

    def score_path(tags, window):
        return (
            scores[range(5), tags, window].sum()
            + model.transitions[tags[:-1], tags[1:]].sum()
        )

    best = [
        max(
            itertools.product(range(3), repeat=5),
            key=lambda tags: score_path(tags, window),
        )
        for window in range(60)
    ]
    assert (
        list(map(tuple, decode(model, scores).T)) == best
        and 0 < best.count((0,) * 5) < 60
    )


def reference_viterbi(scores, transitions):
    best_scores = [scores[0]]
    for score in scores[1:]:
        best_scores.append(score + (best_scores[-1][:, None] + transitions).max(axis=0))
    tags = [best_scores.pop().argmax()]
    while best_scores:
        tags.append((best_scores.pop() + transitions[:, tags[-1]]).argmax())
    return tags[::-1]


def peak_memory_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n_steps, n_windows", [(30, 400), (1, 50), (30, 1), (30, 0)])
def test_decode_with_window_pruning_matches_reference_viterbi(n_steps, n_windows):
    rng = np.random.default_rng(0)
    model = init_tagger(4, 2, rng)
    model.transitions[:] += rng.normal(size=(9, 9))
    scores = rng.standard_normal((n_steps, 9, n_windows), np.float32)
    scores[:, 0] += np.linspace(8, 0, n_windows)
    expected = [
        reference_viterbi(scores[:, :, window], model.transitions)
        for window in range(n_windows)
    ]
    assert decode(model, scores).T.tolist() == expected


def test_decode_skips_viterbi_table_for_windows_without_pii():
    model = init_tagger(4, 2, np.random.default_rng(0))
    scores = np.zeros((WINDOW_SIZE, 9, 200), np.float32)
    scores[:, 0], scores[10, 3, 7] = 5, 9
    assert np.argwhere(decode(model, scores)).tolist() == [[10, 7]]
    assert peak_memory_bytes(decode, model, scores) < scores.nbytes


@pytest.mark.parametrize("n_windows", [0, 1, 37])
def test_emissions_match_reference_bidirectional_lstm(n_windows):
    rng = np.random.default_rng(0)
    model = Tagger(*(param.astype(float) * 2 for param in init_tagger(2, 3, rng)))
    symbols = rng.integers(129, size=(11, n_windows))
    expected = np.zeros((11, 5, n_windows))
    for recurrent, readout, steps in zip(
        model.recurrent, model.readout, [range(11), range(11)[::-1]]
    ):
        hidden, cell, bias = *np.zeros((2, 3, n_windows)), np.ones(n_windows)
        for step in steps:
            *gates, candidate = np.split(
                recurrent @ np.vstack([model.embedding[symbols[step]].T, hidden, bias]),
                4,
            )
            input_gate, forget_gate, output_gate = np.clip(gates, 0, 1)
            cell = forget_gate * cell + input_gate * candidate / (1 + abs(candidate))
            hidden = output_gate * cell / (1 + abs(cell))
            expected[step] += readout @ np.vstack([hidden, bias])
    assert emissions(model, symbols) == pytest.approx(expected, rel=1e-12)


def test_emissions_peak_memory_is_close_to_output_size():
    model = init_tagger(4, 8, np.random.default_rng(0))
    symbols = np.zeros((WINDOW_SIZE, 200), np.uint8)
    assert (
        peak_memory_bytes(emissions, model, symbols)
        < 1.25 * emissions(model, symbols).nbytes
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (0é", "a.b", "255", "256.", "1.", "0000", "4111 1111 1111"]
        ),
        max_size=14,
    )
)
def test_optimised_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span for span in find_candidate_spans(text) if is_valid(text, span)
    ] == list(reference_spans(text))


def test_base_spans_are_summarised_with_code_point_offsets(spark, tagger):
    pii_texts = [
        "𝒳 a@b.c+d@e.f 1.2.3.4.5.6.7.8 1.2.3.999",
        "+4111 1111 1117@x.y",
        f"{random_text(0, 9000)} 10.0.0.1",
    ] * 2
    texts = [*pii_texts, *EDGE_CASE_TEXTS, "9" * 100_000 + ".@"]
    scanned = find_pii(
        with_clashing_columns(documents_from_texts(spark, texts)), tagger
    )
    rows = summarise_spans(scanned, list(KINDS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = (
            list(reference_spans(texts[row.doc_id]))
            if row.doc_id < len(pii_texts)
            else []
        )
        assert row.base_sha256 == sha256(format_spans(spans, list(KINDS)))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert set(format_spans(spans, list(KINDS)).split(",")) <= set(
            row.spans.split(",")
        )


def test_find_pii_handles_null_and_duplicate_rows(spark, tagger):
    text = f"{random_text(1, 12)} {fake_pii('ip', 7).replace('.', '[.]')} {random_text(2, 12)}"
    rows = [
        make_document(1, text),
        make_document(1, text),
        make_document(None, text),
        make_document(2, None),
        make_document(3, ""),
    ]
    (baseline,) = find_pii(documents(spark, rows[:1]), tagger).collect()
    assert [(span.kind, span.base) for span in baseline.spans] == [("ip", False)]
    assert [
        row.spans for row in find_pii(documents(spark, rows), tagger).collect()
    ] == [baseline.spans] * 3 + [[], []]
    assert find_pii(documents(spark, []), tagger).collect() == []


def test_obfuscated_pii_is_detected_across_window_boundaries(spark, tagger):
    obfuscations = {
        "email": ("@", "[at]"),
        "ip": (r"\.", "[.]"),
        "card": (r"(\d{4})\B", r"\1/"),
        "phone": (r"\+1 ", ""),
    }
    texts, expected = [], set()
    for doc_id, (start, kind) in enumerate(
        itertools.product(range(WINDOW_SIZE - 80, WINDOW_SIZE + 10), KINDS)
    ):
        value = re.sub(*obfuscations[kind], fake_pii(kind, 5000 + doc_id))
        texts.append(
            f"{random_text(5000 + doc_id, 200)[: start - 1]} {value} {random_text(doc_id, 30)}"
        )
        expected.add((doc_id, kind, start, start + len(value), False))
    scanned = find_pii(
        documents_from_texts(spark, [*texts, random_text("clean", 20_000)]), tagger
    )
    actual = {(row.doc_id, *span) for row in scanned.collect() for span in row.spans}
    assert len(actual & expected) >= 0.95 * len(actual | expected)


def test_window_spans_are_merged_validated_and_resolved_by_confidence():
    text = "ring 4111 1111 1111 1111 or 12"
    scored_spans = [
        (Span("card", 5, 16), 1.0),
        (Span("card", 12, 24), 9.0),
        (Span("phone", 5, 19), 5.0),
    ]
    assert merge_window_spans(text, [*scored_spans, (Span("phone", 28, 30), 9.0)]) == [
        Span("card", 5, 24)
    ]


def test_saved_tagger_round_trips_and_detected_spans_are_redacted(
    spark, tagger, tmp_path
):
    path = str(tmp_path / "tagger.json")
    with pytest.raises(FileNotFoundError):
        load_tagger(spark, path)
    save_tagger(spark, tagger, path)
    loaded = load_tagger(spark, path)
    assert all(map(np.array_equal, loaded, tagger))
    texts = [
        f"{random_text(1, 12)} {fake_pii(kind, 999)} {random_text(2, 12)}"
        for kind in KINDS
    ]
    expected = [
        f"{random_text(1, 12)} [{kind.upper()}] {random_text(2, 12)}" for kind in KINDS
    ]
    redacted = redact(
        find_pii(documents_from_texts(spark, texts + EDGE_CASE_TEXTS), loaded)
    ).collect()
    assert {row.doc_id: row.text for row in redacted} == dict(
        enumerate(expected + EDGE_CASE_TEXTS)
    )
