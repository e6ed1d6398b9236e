"""Tests for mined URL rules against brute-force counts, and site rules against known cases. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from crashlake.llm.queries import SITE_RULES
from crashlake.llm.url_filter import (
    filter_urls,
    mine_url_rules,
    build_site_rules,
    url_tokens,
)
from tests.llm.support import with_clashing_columns
from tests.support import bag, df_from_columns, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    urls = [
        f"http://{rng.choice(['casino', 'free', 'news', 'shop'])}.example.{rng.choice(['net', 'io'])}"
        f"/{rng.choice(['pills', 'books', 'maps'])}/{i}"
        for i in range(400)
    ]
    blocked = [
        "casino" in url or ("free" in url and "pills" in url) or rng.random() < 0.03
        for url in urls
    ]
    return df_from_columns(
        spark,
        url=[*urls, *urls[:50], None, urls[0]],
        blocked=[*blocked, *blocked[:50], True, None],
    )


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_url_rules(with_clashing_columns(labelled))


def test_rules_are_minimal_itemsets_meeting_support_and_confidence_thresholds(
    labelled, mined
):
    rows = collect_tuples(
        labelled.filter("blocked IS NOT NULL").select(url_tokens(), "blocked")
    )
    total_counts = Counter()
    blocked_counts = Counter()
    n_blocked = sum(blocked for _, blocked in rows)
    for tokens, blocked in rows:
        subsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    metrics = {
        tokens: (n / n_blocked, n / (total_counts[tokens] + 1))
        for tokens, n in blocked_counts.items()
        if n >= 3
    }
    strong_rules = {
        tokens
        for tokens, (support, confidence) in metrics.items()
        if support >= 0.02 and confidence >= 0.8
    }
    minimal_rules = {
        tokens
        for tokens in strong_rules
        if not any(other < tokens for other in strong_rules)
    }
    assert {
        frozenset(row.tokens): (row.support, row.confidence) for row in mined.collect()
    } == {tokens: pytest.approx(metrics[tokens]) for tokens in minimal_rules}
    assert minimal_rules == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:pills"}),
    }


def test_filter_applies_longest_matching_site_rule_and_falls_back_to_mined_rules(
    spark, mined
):
    long_host = "a." * 20_000 + "com"
    expected = {
        "https://A.Example.ORG/es/x?q=/de/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://casino.example.org/en/2": (
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://com/de/a://org/\nb": ("com", "/de/a://org/\nb", "com/de/", "block"),
        "http://Ä.casino.net/": ("Ä.casino.net", "/", None, "block"),
        "http://free.unseen.tv/new/PILLS": (
            "free.unseen.tv",
            "/new/PILLS",
            None,
            "block",
        ),
        "http://free.unseen.tv/casino": ("free.unseen.tv", "/casino", None, "allow"),
        f"http://{long_host}/de/": (long_host, "/de/", "com/de/", "block"),
        "casino.example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_clashing_columns(df_from_columns(spark, url=[*expected, *expected]))
    actual = filter_urls(pages, build_site_rules(spark, SITE_RULES), mined).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert bag(actual) == {(url, *fields): 2 for url, fields in expected.items()}


def test_mining_covers_all_tokens_of_frequently_repeated_long_url(spark):
    words = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    labelled = df_from_columns(
        spark, url=["http://x/" + "/".join(words)] * 30, blocked=[True] * 30
    )
    assert {f"path:{word}" for word in words} < {
        key for (key,) in collect_tuples(mine_url_rules(labelled).select("key"))
    }


def test_rules_span_whole_urls_and_have_any_number_of_tokens(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcde")
    rows = [
        (
            f"http://{host}.example.org/{filler}?{query}",
            host == "free" and query == "pills=cheap",
        )
        for host in ("free", "news")
        for filler in (path[:32], path)
        for query in ("pills=cheap", "maps")
    ]
    words = ["four", "one", "three", "two"]
    rows += [
        ("http://x/" + "/".join(subset), size == 4)
        for size in (3, 4)
        for subset in combinations(words, size)
    ]
    rules = mine_url_rules(
        df_from_columns(spark, **dict(zip(["url", "blocked"], zip(*rows * 10))))
    )
    assert {
        tuple(rule.tokens): (rule.support, rule.confidence) for rule in rules.collect()
    } == {
        ("host:free", "query:pills"): pytest.approx((2 / 3, 20 / 21)),
        ("host:free", "query:cheap"): pytest.approx((2 / 3, 20 / 21)),
        tuple(f"path:{word}" for word in words): pytest.approx((1 / 3, 10 / 11)),
    }
