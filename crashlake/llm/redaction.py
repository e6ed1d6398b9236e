"""Redact the PII or secrets that a scanner detected in text."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, size, when

from crashlake.llm.rows import valid_utf8_text


def redact(scanned: DataFrame) -> DataFrame:
    """Replace each span found by ``find_pii`` or ``find_secrets`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span, with ties broken by list order.
    Texts without spans, including null and empty ones, are unchanged and never leave the JVM. ``spans`` is
    dropped because its offsets are no longer valid. All rows and other columns are preserved, with no shuffle.
    """

    @pandas_udf("string")
    def mask_udf(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                text and _mask_spans(text, text_spans)
                for text, text_spans in zip(texts, spans)
            ],
            dtype=object,
        )

    has_spans = size("spans") > 0
    redacted = mask_udf(when(has_spans, valid_utf8_text()).otherwise(""), "spans")
    return scanned.withColumn(
        "text", when(has_spans, redacted).otherwise(col("text"))
    ).drop("spans")


def _mask_spans(text: str, spans: Iterable[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
