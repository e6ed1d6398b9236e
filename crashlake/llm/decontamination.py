"""Remove benchmark passages from training text by scanning it with a suffix automaton of the benchmark items.

If the benchmark fits in one automaton, the corpus is read once with no shuffle. Larger benchmarks are split into
chunks, with one corpus scan per chunk. Passes before the last materialize only leak positions, not text.
"""

import re
from collections.abc import Iterable
from functools import partial, reduce
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    pandas_udf,
    sha2,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from crashlake.llm.rows import (
    PACKED_COLUMNS,
    ROW_STRUCT,
    pack_columns,
    text_bytes,
    text_or_empty,
)
from crashlake.llm.suffix_automaton import SuffixAutomaton, build_automaton
from crashlake.operators.lookup import skew_aware_join
from crashlake.operators.ordered import scan_groups, sum_before
from crashlake.scratch import pin

WINDOW_WORDS = 10

# Size limit on the benchmark text per automaton, which bounds how much is collected or broadcast at a time.
MAX_AUTOMATON_BYTES = 2 << 20

# Replaces each removed span. It tokenizes as a word, so the text on either side cannot join into a new leak.
OMISSION_MARKER = "…".encode()

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()

_FINDINGS_SCHEMA = (
    "n_words bigint, bounds array<bigint>, item_ids array<string>, cut_text binary"
)
_RESULT_COLUMNS = ["n_words", "n_hit", "hit_spans", "item_ids", "clean_text"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between their ``text`` and ``benchmark`` (``item_id``, ``text``).

    A passage is a leak if it matches ``window_words`` consecutive words of an item, or the fraction
    ``item_coverage`` of the item's words. ASCII case and punctuation are ignored. The following columns are
    added, replacing any existing columns with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside any leak;
    - ``hit_spans``: the merged leaks as word offsets ``start`` (inclusive) and ``end`` (exclusive);
    - ``item_ids``: the IDs of the leaked items, as sorted strings;
    - ``clean_text``: the original text with each span replaced by an ellipsis.

    Null text has no words and stays null. Duplicate rows get the same result. Items without words never match,
    items with the same ID count as one, and a null ID becomes an empty string. An empty benchmark yields no leaks.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "A leak must be at least one word long and cover at most a whole item."
        )
    *earlier_chunks, last_chunk = _split_benchmark(benchmark, max_automaton_bytes)
    build_scan = partial(
        _build_scan_column, window_words=window_words, item_coverage=item_coverage
    )
    null_findings = lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    packed_docs = docs.select(
        "text",
        null_findings.alias("found"),
        pack_columns(docs, replaced=_RESULT_COLUMNS),
    )
    if earlier_chunks:
        packed_docs = _with_leaks(packed_docs, map(build_scan, earlier_chunks))
    packed_docs = packed_docs.withColumn("found", build_scan(last_chunk))

    bounds = col("found.bounds")
    starts = F.filter(bounds, lambda _, i: i % 2 == 0)
    ends = F.filter(bounds, lambda _, i: i % 2 == 1)
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return packed_docs.select(
        PACKED_COLUMNS,
        "found.n_words",
        aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("hit_spans"),
        "found.item_ids",
        coalesce(col("found.cut_text").cast("string"), "text").alias("clean_text"),
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_ratio: float = 0.5,
    **scan_options: float,
) -> DataFrame:
    """Remove the leaks that ``find_contamination`` detects with ``scan_options``, keeping the columns of ``docs``.

    A document is dropped if its fraction of leaked words exceeds ``max_hit_ratio``. Clean documents are
    unchanged. For modified documents, ``n_chars`` is recomputed if the column exists.
    """
    annotated = find_contamination(
        docs.select("text", pack_columns(docs).alias("document")),
        benchmark,
        **scan_options,
    )
    retained_docs = annotated.where(col("n_hit") <= max_hit_ratio * col("n_words"))
    cleaned = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_hit") > 0, length("clean_text")).otherwise(
            col("document.n_chars")
        )
        cleaned = cleaned.withField("n_chars", n_chars)
    return retained_docs.select(cleaned.alias("document")).select("document.*")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the distinct items into one or more chunks, each exceeding ``max_bytes`` by at most its last item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = octet_length("item_id") + octet_length("text")
    with_offsets = scan_groups(
        items, [], ["item_id", "text"], offset=sum_before(item_bytes)
    )
    chunk_col = floor(col("offset") / max_bytes).alias("part")
    chunked = pin(with_offsets.select("item_id", text_bytes().alias("text"), chunk_col))
    chunk_ids = sorted(chunked.agg(collect_set("part")).first()[0]) or [0]
    return [
        chunked.where(col("part") == chunk_id).drop("part") for chunk_id in chunk_ids
    ]


def _with_leaks(docs: DataFrame, scan_cols: Iterable[Column]) -> DataFrame:
    """Set ``found`` to the combined results of ``scan_cols``, materialized once per distinct contaminated text."""
    docs = docs.withColumn("digest", sha2(text_bytes(), 256))

    def find_leaks(scan_col: Column) -> DataFrame:
        scanned = docs.withColumn("found", scan_col).select(
            "digest", "found.bounds", "found.item_ids"
        )
        return pin(scanned.where(size("bounds") > 0).distinct())

    findings = struct(
        *[flatten(collect_list(name)).alias(name) for name in ("bounds", "item_ids")]
    )
    leaks_by_digest = pin(
        reduce(DataFrame.unionByName, map(find_leaks, scan_cols))
        .groupBy("digest")
        .agg(findings.alias("found"))
    )
    return skew_aware_join(
        docs.drop("found"),
        (leaks_by_digest, ["digest"]),
        spread_by=to_json(ROW_STRUCT),
        how="left",
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_scan_column(
    items: DataFrame, window_words: int, item_coverage: float
) -> Column:
    """Build an expression that scans for leaks of ``items`` and merges them with the existing ``found`` column."""
    tokenized = [(item_id, _tokenize(bytes(text))) for item_id, text in items.collect()]
    windowed = [
        (item_id, words, min(window_words, ceil(item_coverage * len(words))))
        for item_id, words in tokenized
    ]
    broadcast_automaton = items.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(windowed))
    )

    @pandas_udf(_FINDINGS_SCHEMA)
    def scan_batch(
        texts: pd.Series, bounds: pd.Series, item_ids: pd.Series
    ) -> pd.DataFrame:
        automaton = SuffixAutomaton(*broadcast_automaton.value)
        findings = [_scan_text(automaton, *row) for row in zip(texts, bounds, item_ids)]
        return pd.DataFrame(
            findings, columns=["n_words", "bounds", "item_ids", "cut_text"]
        )

    # Mark the UDF as nondeterministic so a filter on its output does not make Spark evaluate it twice.
    prior_findings = [
        coalesce(f"found.{name}", array()) for name in ("bounds", "item_ids")
    ]
    return scan_batch.asNondeterministic()(text_bytes(), *prior_findings)


def _scan_text(
    automaton: SuffixAutomaton, text: bytes, prior_bounds, prior_item_ids
) -> tuple:
    words = _tokenize(text)
    spans = list(zip(prior_bounds[::2], prior_bounds[1::2]))
    windows = set()
    for start, end, state in automaton.leaks(words):
        spans.append((start, end))
        windows.add((state, end - start))
    bounds: list[int] = []
    for start, end in sorted(spans):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    item_ids = set(prior_item_ids).union(
        *(automaton.windows[state][width] for state, width in windows)
    )
    return (
        len(words),
        bounds,
        sorted(item_ids),
        _remove_word_spans(text, bounds) if bounds else None,
    )


def _remove_word_spans(text: bytes, bounds: list[int]) -> bytes:
    """Replace each span with ``OMISSION_MARKER``. ``bounds`` alternates start and exclusive end word offsets."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    segment_starts = [0, *(word_spans[end - 1][1] for end in bounds[1::2])]
    segment_ends = [*(word_spans[start][0] for start in bounds[::2]), len(text)]
    return OMISSION_MARKER.join(
        text[start:end] for start, end in zip(segment_starts, segment_ends)
    )
