"""Aggregates with explicit null handling, and date and time truncation for grouping reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from restockery.schemas import MONEY


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_known_amounts(amounts: Column | str) -> Column:
    """Sum monetary amounts, ignoring nulls."""
    return total(amounts).cast(MONEY)


def sum_amounts_or_null(amounts: Column | str) -> Column:
    """Sum monetary amounts, or return null if any is null so that a partial sum is not mistaken for the total."""
    return F.when(F.count(amounts) == F.count("*"), F.sum(amounts)).cast(MONEY)


def median_with_zeros(sorted_values: Column, length: int) -> Column:
    """Return the median of an ascending array of positive values, as if zero-padded to ``length`` elements.

    Days without demand have no rows, and this avoids generating them.
    """

    def nth_largest(n: int) -> Column:
        return F.coalesce(F.try_element_at(sorted_values, F.lit(-n)), F.lit(0))

    return (nth_largest((length + 1) // 2) + nth_largest(length // 2 + 1)) / 2


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
