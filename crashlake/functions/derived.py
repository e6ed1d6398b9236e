"""Derived warehouse columns computed from a crash record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    pmod,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from crashlake.functions.basics import ColumnOrName, as_column, percent

SEVERITIES = ("None", "Low", "Medium", "High")
STOP_SEPARATOR = " - "

# "Medium" starts at a fatality rate of 5% and "High" at 30%, after rounding half up to one
# decimal place. These thresholds are the smallest unrounded rates that round to those values.
MEDIUM_THRESHOLD_PERCENT = 4.95
HIGH_THRESHOLD_PERCENT = 29.95


def maker_of(aircraft_type: ColumnOrName) -> Column:
    """Return the aircraft type up to its first space (not tab). A leading space gives an empty string."""
    return substring_index(aircraft_type, " ", 1)


def country_of(location: ColumnOrName) -> Column:
    """Return the trimmed text after the location's last comma, or null if it has no comma (e.g. seas)."""
    return when(
        as_column(location).contains(","), trim(substring_index(location, ",", -1))
    )


def classify_severity(fatalities: ColumnOrName, aboard: ColumnOrName) -> Column:
    """Classify severity by the fatality rate among those aboard. An undefined rate defaults to "High"."""
    fatality_rate = percent(fatalities, aboard)
    return (
        when(as_column(fatalities) == 0, "None")
        .when(fatality_rate < MEDIUM_THRESHOLD_PERCENT, "Low")
        .when(fatality_rate < HIGH_THRESHOLD_PERCENT, "Medium")
        .otherwise("High")
    )


def year_to_decade(year: ColumnOrName) -> Column:
    return as_column(year) - pmod(year, lit(10))


def has_plausible_counts() -> Column:
    """Return whether ``aboard`` is positive and ``fatalities`` is between 0 and ``aboard``, as rates require."""
    return (col("aboard") > 0) & col("fatalities").between(0, col("aboard"))


def stops_of(route: ColumnOrName) -> Column:
    """Split a route formatted as "A - B - C" into trimmed, non-empty stops."""
    return array_remove(
        transform(split(route, STOP_SEPARATOR), lambda stop: trim(stop)), ""
    )
