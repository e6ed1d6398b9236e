"""Parsers for raw strings that return null on malformed input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring_index, when

from crashlake.functions.basics import ColumnOrName, as_column

# Accepted input formats. The patterns end in \z because $ would also allow a trailing newline.
DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
NUMBER_PATTERN = r"^\s*[+-]?\d+(\.\d*)?\s*\z"
FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
TIME_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d\z"


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from numeric year, month and day strings, or return null if the date is invalid."""
    return concat_ws("-", year, month, day).try_cast("date")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict MM/dd/yyyy format: zero-padded, with no surrounding characters.

    The digits are rearranged manually because a date formatter's result depends on session settings.
    """
    text = as_column(text)
    return when(
        text.rlike(DATE_PATTERN),
        try_make_date(text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)),
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate it toward zero, since exports write counts like "12.0".

    Exponents, thousands separators and values that overflow a 32-bit integer return null.
    """
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(NUMBER_PATTERN), integer_part).when(
        text.rlike(FRACTION_PATTERN), 0
    )


def parse_hour(text: ColumnOrName) -> Column:
    """Parse the hour from a time formatted as H:MM or HH:MM."""
    return when(
        as_column(text).rlike(TIME_PATTERN),
        substring_index(text, ":", 1).try_cast("int"),
    )
