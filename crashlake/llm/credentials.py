"""Secret scanning that links the parts of a credential (identifier, secret and endpoint) by proximity.

Short passwords, random-looking tokens, usernames and addresses are too common to report on their own. They are
reported only when a complementary part is nearby in the same scope: a secret near an identifier or an
endpoint, or vice versa. A scope ends at a blank line or a ``[section]`` heading.

Only match offsets are shuffled, never document text or secret values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from crashlake.llm.rows import (
    PACKED_COLUMNS,
    ROW_STRUCT,
    pack_columns,
    text_hash,
    text_or_empty,
)
from crashlake.llm.spans import SPANS_TYPE
from crashlake.operators.lookup import lookup_join
from crashlake.scratch import pin

# Maximum number of characters between two parts of the same credential.
MAX_GAP = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"
QUERY = "query"


class CredentialPattern(NamedTuple):
    """A regex ending in its only capture group, the value. Base spans cover the full match, weak spans the value."""

    kind: str
    role: str
    pattern: str
    value_check: str = ""
    by_shape: bool = (
        False  # Detected by format alone, with no key name or context to indicate its role
    )


BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = (IDENTIFIER, SECRET, ENDPOINT)

_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"""[^\s"',;<>]"""

# Config key names for each credential part.
_IDENTIFIER_NAMES = (
    "user_?(?:name|id)?|uid|login|(?:account|client|app|key|tenant)_?(?:id|sid|name)"
)
_SECRET_NAMES = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret)_?key"
)
_ENDPOINT_NAMES = "host(?:name)?|server|endpoint"

# A value ends at the next query parameter. Passwords can contain "&x=", so outside a query string
# a secret is only terminated by a parameter that names another credential part.
_NAME_CHAR = r"[\w.%\[\]-]"
_NEXT_PARAMETER = rf"[?&]{_NAME_CHAR}++="
_NEXT_CREDENTIAL_PARAMETER = rf"[?&]{_NAME_CHAR}*?(?<![a-z])(?:{_IDENTIFIER_NAMES}|{_SECRET_NAMES}|{_ENDPOINT_NAMES})="
_UP_TO_PARAMETER = rf"(?:(?!{_NEXT_PARAMETER}){_VALUE_CHAR}){{3,}}+"
_UP_TO_CREDENTIAL_PARAMETER = (
    rf"(?:(?!{_NEXT_CREDENTIAL_PARAMETER}){_VALUE_CHAR}){{3,}}+"
)
_QUERY_PARAMETER_PREFIX = rf"[?&]{_NAME_CHAR}{{1,99}}="
_VALUE = f"({_UP_TO_PARAMETER})"
_SECRET_VALUE = f"((?<={_QUERY_PARAMETER_PREFIX}){_UP_TO_PARAMETER}|(?<!{_QUERY_PARAMETER_PREFIX}){_UP_TO_CREDENTIAL_PARAMETER})"

# Reject placeholders such as null literals, masked values and template variables.
_NO_PLACEHOLDER = r"^(?!(?i:none|null|true|false|x+|\*+)$)[^${%]"

_MIXED_CASE_AND_DIGIT = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        ".{12}",
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})"),
    CredentialPattern("hex", SECRET, "([0-9a-f]{16,})", by_shape=True),
    CredentialPattern(
        IDENTIFIER,
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_IDENTIFIER_NAMES}){_ASSIGNMENT}{_VALUE}",
    ),
    CredentialPattern(IDENTIFIER, IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)"),
    CredentialPattern(
        SECRET,
        SECRET,
        rf"(?i)(?<![a-z])(?:{_SECRET_NAMES}){_ASSIGNMENT}{_SECRET_VALUE}",
        _NO_PLACEHOLDER,
    ),
    CredentialPattern(
        SECRET, SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", _NO_PLACEHOLDER
    ),
    CredentialPattern(
        SECRET,
        SECRET,
        "(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{24,}={0,2})",
        _MIXED_CASE_AND_DIGIT,
        by_shape=True,
    ),
    CredentialPattern(
        ENDPOINT,
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:{_ENDPOINT_NAMES}){_ASSIGNMENT}(?![a-z]++://){_VALUE}",
    ),
    CredentialPattern(
        ENDPOINT, ENDPOINT, rf"://(?:[^\s/@]*+@)?{_VALUE}", by_shape=True
    ),
    CredentialPattern(QUERY, QUERY, rf"(\?{_NAME_CHAR}++={_VALUE_CHAR}*+)"),
    CredentialPattern(
        SCOPE_END, SCOPE_END, r"(\n)(?=[\t\r\x20]*+(?:\n|\[[\w\x20.-]++\]))"
    ),
)

_DOC_KEY = ["doc_id", "digest"]


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Add or replace a ``spans`` column on ``docs`` (``doc_id``, ``text``) with the secrets found in each text.

    Base spans (``BASE_KINDS``) are always reported. Weak spans, whose kind equals their role, require a
    complementary part that overlaps them or is within ``max_gap`` characters. A part is ignored for linking if it
    is nested in one with the same role or, when detected by format alone, in any other part. For identical spans,
    the pattern listed first is treated as the outer one. A random token in a URL query string may be a page ID,
    so it is linked only to identifiers.

    Null and empty texts have no spans. Parts are never linked across rows, even with the same ID, and duplicate
    rows get the same spans.
    """
    parts = pin(_extract_credential_parts(docs))
    confirmed = parts.filter("base").unionByName(
        _confirm_weak_parts(parts.filter("counts"), max_gap)
    )
    sorted_spans = sort_array(
        collect_set(struct("start", "part", "kind", "end", "base"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(span["kind"], span["start"], span["end"], span["base"]),
    )
    doc_spans = confirmed.groupBy(_DOC_KEY).agg(spans.cast(SPANS_TYPE).alias("spans"))
    joined = lookup_join(
        docs.select("doc_id", text_hash(), pack_columns(docs, replaced=["spans"])),
        doc_spans,
        _DOC_KEY,
        "left",
    )
    return joined.select(
        ROW_STRUCT, coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    ).select(PACKED_COLUMNS, "spans")


def _extract_credential_parts(docs: DataFrame) -> DataFrame:
    """Extract the credential parts of each distinct row, with their ``start``, ``end`` and ``scope``.

    Spark returns regex matches without their offsets, so offsets are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """
    value_cols = {
        f"values_{i}": regexp_extract_all(text_or_empty(), lit(rule.pattern))
        for i, rule in enumerate(CREDENTIAL_PATTERNS)
    }
    extracted = docs.select("doc_id", text_hash(), "text").withColumns(value_cols)
    matches = extracted.select(
        *_DOC_KEY, inline(concat(*map(_match_lengths, range(len(CREDENTIAL_PATTERNS)))))
    ).distinct()

    end = F.sum("advance").over(Window.partitionBy(*_DOC_KEY, "part").orderBy("number"))
    valid_spans = (
        matches.repartition(*_DOC_KEY)
        .withColumns({"end": end, "start": end - col("length")})
        .filter("passes")
    )
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("start", desc("end"), "part")
    kind = get(lit([rule.kind for rule in CREDENTIAL_PATTERNS]), col("part"))
    role = get(lit([rule.role for rule in CREDENTIAL_PATTERNS]), col("part"))
    by_shape = get(lit([rule.by_shape for rule in CREDENTIAL_PATTERNS]), col("part"))

    def is_nested_in(*roles: str) -> Column:
        ends = when(role.isin(*roles), col("end"))
        return zeroifnull(
            F.max(ends).over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
        ) >= col("end")

    is_redundant = when(by_shape, is_nested_in(*WEAK_KINDS))
    for weak_role in WEAK_KINDS:
        is_redundant = is_redundant.when(role == weak_role, is_nested_in(weak_role))
    return valid_spans.select(
        *_DOC_KEY,
        "part",
        "start",
        "end",
        kind.alias("kind"),
        kind.isin(*BASE_KINDS).alias("base"),
        (role == SECRET).alias("is_secret"),
        (~is_redundant).alias("counts"),
        (by_shape & is_nested_in(QUERY)).alias("may_be_page_id"),
        count_if(role == SCOPE_END).over(doc_window).alias("scope"),
    ).filter(~col("kind").isin(SCOPE_END, QUERY))


def _match_lengths(index: int) -> Column:
    """Return the index, end offset relative to the previous match's end, and span length of each pattern match."""
    rule = CREDENTIAL_PATTERNS[index]
    values = col(f"values_{index}")
    gaps = F.slice(split("text", rule.pattern), 1, size(values))
    matches = regexp_extract_all("text", lit(rule.pattern), 0)

    def measure_match(entry: Column, match_index: Column) -> Column:
        return struct(
            lit(index).alias("part"),
            match_index.alias("number"),
            (length(entry["gap"]) + length(entry["match"])).alias("advance"),
            length(entry["match" if rule.kind in BASE_KINDS else "value"]).alias(
                "length"
            ),
            entry["value"].rlike(rule.value_check).alias("passes"),
        )

    zipped = arrays_zip(
        gaps.alias("gap"), matches.alias("match"), values.alias("value")
    )
    return when(size(values) > 0, transform(zipped, measure_match)).otherwise(array())


def _confirm_weak_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak parts that have a complementary part nearby, using a binned range join.

    Offsets are bucketed into bins of width ``max_gap + 1``. Each part is assigned to the bins it overlaps, and
    weak parts probe the bins within ``max_gap``. This bounds the comparisons per part regardless of scope length.
    """

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(
            sequence(floor(lower / (max_gap + 1)), floor(upper / (max_gap + 1)))
        )

    def is_page_id_pair(token_alias: str, endpoint_alias: str) -> Column:
        return col(f"{token_alias}.may_be_page_id") & (
            col(f"{endpoint_alias}.kind") == ENDPOINT
        )

    start, end = col("start"), col("end")
    weak_parts = (
        parts.filter(~col("base"))
        .withColumn("bin", explode_bins(start - max_gap, end + max_gap))
        .alias("weak")
    )
    other_parts = parts.withColumn("bin", explode_bins(start, end)).alias("other")
    key_conditions = [
        col(f"weak.{key}").eqNullSafe(col(f"other.{key}"))
        for key in (*_DOC_KEY, "scope", "bin")
    ]
    gap = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    is_complementary = col("weak.is_secret") != col("other.is_secret")
    is_page_link = is_page_id_pair("weak", "other") | is_page_id_pair("other", "weak")
    return weak_parts.join(
        other_parts,
        [*key_conditions, is_complementary, ~is_page_link, gap <= max_gap],
        "left_semi",
    ).drop("bin")
