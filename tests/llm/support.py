"""Small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th er an in on re he ing st ou".split(),
    "de": "sch ung ge ei ver lich ä zu keit be".split(),
}

# Names that collide with the operators' internal or output columns.
CLASHING_NAMES = [
    "row",
    "digest",
    "size",
    "key",
    "count",
    "found",
    "spans",
    "shard",
    "epoch",
    "host",
    "_salt",
    "a.b",
]


def random_text(seed, n_words=60, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_document(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def documents(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENTS))


def documents_from_texts(spark, texts):
    return documents(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_NAMES])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans, kinds):
    """Serialize ``(kind, start, end)`` tuples in the scanners' summary format."""
    ordered = sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "one",
    "Two  ones",
    "ÄÖ 𝒳 漢字\u00a0x \x00 y",
    random_text("long", 40_000),
    "a" * 200_000,
]

EDGE_CASE_DOCUMENTS = [
    *(
        make_document(doc_id, random_text(doc_id), source=f"s{doc_id % 3}")
        for doc_id in range(30)
    ),
    *(make_document(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[make_document(200, random_text(200))] * 3,
    make_document(201, random_text(200)),
    make_document(201, random_text(201)),
    make_document(202, random_text(202), lang=None, source=None),
    make_document(None, random_text(203)),
    make_document(None, None, None, None),
    make_document(-(2**63), random_text(204), source=""),
]
