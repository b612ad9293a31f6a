"""Strict parsing of input strings. Values that do not exactly match the expected format become null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def real_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as YYYY-MM-DD."""
    return F.when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def real_time(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` formatted as a date, T or a space, then HH:MM:SS with up to six fractional digits."""
    return F.when(matches_fully(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def plain_int(text: Column) -> Column:
    """Parse a 32-bit integer from digits with an optional minus sign; ``3.0`` and ``+3`` become null."""
    return F.when(matches_fully(text, r"-?\d+"), text.try_cast("int"))


def is_non_empty(column_name: str) -> Column:
    """Return a filter condition for rows where the string column is neither null nor empty."""
    return F.col(column_name) != ""


def time_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a literal, independent of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
