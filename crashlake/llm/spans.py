"""Schema and summary of the text spans returned by the scanners."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

# Offsets are zero-based code points with an exclusive end. A base span is confirmed by a pattern match alone.
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"


def summarise_spans(
    scanned: DataFrame, base_kinds: Sequence[str], other_kinds: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, base span counts per kind, the base spans' ``base_sha256``, and all ``spans`` as a string.

    Spans are serialized as comma-separated ``kind:start:end``, sorted by start and then by the given kind order.
    """
    kinds = lit([*base_kinds, *other_kinds])

    def serialize_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            serialized = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                span["start"],
                array_position(kinds, span["kind"]),
                span["end"],
                serialized.alias("written"),
            )

        return array_join(sort_array(transform(spans, with_sort_key))["written"], ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )
