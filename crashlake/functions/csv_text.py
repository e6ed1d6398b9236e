"""Parse CSV content stored in a column, where each value has its own header.

``from_csv`` cannot do this because it expects a single record and a fixed schema. The dialect uses
comma delimiters, double quotes recognised only at the start of a field, inner quotes escaped by
doubling, and LF or CRLF record separators. An unclosed quote extends to the end of the input. All
quantifiers are possessive, which keeps matching linear and non-recursive for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from crashlake.functions.basics import ColumnOrName, as_column, null_if_empty

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def split_records(text: ColumnOrName) -> Column:
    """Split file content into records, dropping a leading byte-order mark, line endings and empty lines."""
    lines = regexp_extract_all(
        text, lit(rf"{_BYTE_ORDER_MARK}({_RECORD})(?:\r?\n|\z)"), 1
    )
    return array_remove(lines, "")


def first_record(text: ColumnOrName) -> Column:
    """Return the first record of ``split_records`` without parsing the rest, or null if there is none."""
    return null_if_empty(
        regexp_extract(text, rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+({_RECORD})", 1)
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: ColumnOrName) -> Column:
    """Strip a quoted field's enclosing quotes and unescape inner ones. Unquoted fields are unchanged."""
    field = as_column(field)
    stripped = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?+', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def has_unclosed_quote(field: ColumnOrName) -> Column:
    """Return whether a raw field has an opening quote but no closing quote, as in a truncated file."""
    return as_column(field).rlike(rf'\A"{_QUOTED_TEXT}\z')
