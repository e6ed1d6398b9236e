"""Secret scans against plain regular expressions. Every credential here is made up for the test."""

import random
import re

from crashlake.llm.credentials import BASE_KINDS, MAX_GAP, WEAK_KINDS, find_secrets
from crashlake.llm.spans import summarise_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    format_spans,
    documents_from_texts,
    sha256,
    with_clashing_columns,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_WORD = "madeUp0For1The2Test3" * 2


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    yield from (
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    )
    yield from (
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    )
    yield from (
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    )


def test_base_spans_match_reference_regexes(any_spark):
    fragments = [
        *"=: \"'\n𝒳\x00",
        "ToKen",
        "secret=",
        "to\u212aen=",
        "API_KEY",
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        "12345678",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "token=secret: abcdefghijklm", f"é {ACCESS_ID} " * 5000]
    scanned = find_secrets(
        with_clashing_columns(documents_from_texts(any_spark, texts))
    )
    rows = summarise_spans(scanned, BASE_KINDS, WEAK_KINDS).collect()
    assert len(rows) == len(texts) and all(
        sum(row[column] > 0 for row in rows) > 5 for column in (1, 2, 3)
    )
    for row in rows:
        spans = list(reference_spans(texts[row.doc_id] or ""))
        assert row.base_sha256 == sha256(format_spans(spans, BASE_KINDS))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(BASE_KINDS)
        ] == [span for span in format_spans(spans, BASE_KINDS).split(",") if span]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    pair = [("identifier", "ann"), ("secret", "hunter2")]
    expected = {
        "user=ann pwd=hunter2": pair,
        f"user=ann{' ' * (MAX_GAP - 4)}pwd=hunter2": pair,
        f"user=ann{' ' * (MAX_GAP - 3)}pwd=hunter2": [],
        "user=ann\n\npwd=hunter2": [],
        "[one]\nuser=ann\n[two]\npwd=hunter2": [],
        "pwd=hunter2 token=abcd": [],
        "user=ann host=db.example.org": [],
        "user=ann password=${FROM_VAULT} pwd=None": [],
        "𝒳 sql://ann:hunter2@db.example.org/main": [
            *pair,
            ("endpoint", "db.example.org/main"),
        ],
        f"see https://example.org/?v={RANDOM_WORD}": [],
        RANDOM_WORD: [],
        f"{ACCESS_ID}\n{RANDOM_WORD}": [("access", ACCESS_ID), ("secret", RANDOM_WORD)],
        "host: db.example.org token=abcdefghijkl": [
            ("endpoint", "db.example.org"),
            ("assign", "token=abcdefghijkl"),
        ],
        "user=ann": [],
        "pwd=hunter2": [],
    }
    expected |= {
        f"{' ' * offset}user=ann{' ' * 190}pwd=hunter2": pair
        for offset in range(1, 420, 7)
    }
    docs = documents(
        spark,
        [make_document(doc_id, text) for text in expected for doc_id in (1, 1, None)],
    )
    rows = find_secrets(docs).collect()
    assert len(rows) == 3 * len(expected)
    for row in rows:
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.spans
        ] == expected[row.text]


def test_greedy_match_does_not_hide_complementary_matches(spark):
    user = ("identifier", "ann")
    password = ("secret", "hunter2")
    endpoint = ("endpoint", "db.example.org/app")
    # Fake JDBC URLs, query strings and form bodies.
    expected = {
        "jdbc:mysql://db.example.org/app?user=root&password=hunter2": [
            endpoint,
            ("identifier", "root"),
            password,
        ],
        "user=ann&pwd=hunter2": [user, password],
        "pwd=hunter2&db_user=ann&lang=en": [password, user],
        "https://db.example.org/app?ssl=1&pwd=hunter2&lang=en": [endpoint, password],
        "https://db.example.org/app?token=abcdefghijkl": [
            endpoint,
            ("assign", "token=abcdefghijkl"),
        ],
        f"https://db.example.org/app?user=ann&sig={RANDOM_WORD}": [
            user,
            ("secret", RANDOM_WORD),
        ],
        "user=ann pwd=hun?ter&x=2": [user, ("secret", "hun?ter&x=2")],
        "user=ann|pwd=hunter2": [("identifier", "ann|pwd=hunter2"), password],
        "user=ann&pwd=" + "a𝒳" * 20_000: [user, ("secret", "a𝒳" * 20_000)],
        "https://db.example.org/app?user=ann&pwd=&lang=en": [],
        f"user=ann client_id={RANDOM_WORD}": [],
    }
    rows = find_secrets(documents_from_texts(spark, expected)).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    } == expected
