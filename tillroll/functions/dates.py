"""Parsing and conversion of receipt dates and times, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    quarter,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

_YEAR_FIRST_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})([-/.])([0-9]{1,2})\2"
_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def valid_date(text: Column) -> Column:
    """Parse a year-month-day date, including unpadded ones like ``2024-3-8``; otherwise null."""
    return when(text.rlike(rf"\A{_YEAR_FIRST_PATTERN}\z"), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Like :func:`valid_date`, but also accepts a trailing time and day-first dates."""
    trimmed = trim(text)
    rewrite_rules = (
        (rf"(?s)\A({_YEAR_FIRST_PATTERN})[ T].*\z", "$1"),
        (_DAY_FIRST_PATTERN + r"([0-9]{4})\z", "$4-$3-$1"),
        (_DAY_FIRST_PATTERN + r"([0-9]{2})\z", "20$4-$3-$1"),
    )
    return coalesce(
        *(valid_date(regexp_replace(trimmed, *rule)) for rule in rewrite_rules)
    )


def format_month(date_col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def printed_month(text: Column) -> Column:
    """Return the ``yyyy-MM`` month of a receipt date string; null if the date is invalid."""
    return format_month(valid_date(text))


def to_month_index(month: Column) -> Column:
    """Convert ``yyyy-MM`` to an integer index in which consecutive months differ by 1."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def format_quarter(date_col: Column) -> Column:
    """Format a date as its year and quarter, such as ``2024-Q1``."""
    year = substring(date_col.cast("string"), 1, 4)
    return concat(year, lit("-Q"), quarter(date_col).cast("string"))


def hour_of(text: Column) -> Column:
    """Extract the hour from a 24-hour ``H:MM`` or ``H:MM:SS`` time; null for anything else."""
    return nullif(regexp_extract(text, _TIME_PATTERN, 1), lit("")).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")


def utc_ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    micros = seconds_between(_epoch(), utc_time) * 1_000_000
    return timestamp_micros(micros.cast("bigint"))


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, the type stored in tables."""
    return _epoch() + unix_micros(timestamp) * lit(timedelta(microseconds=1))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
