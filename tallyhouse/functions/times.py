"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_seconds`` and ``timestamp_diff`` convert these values via the session time
zone, which shifts them around daylight saving transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_add, expr, lit, to_date

from tallyhouse.functions.text import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# An origin of 0001-01-01 keeps offsets non-negative, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def span(seconds: int) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL '{int(seconds)}' SECOND")


def to_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return (as_column(timestamp) - expr(_ORIGIN)).cast("bigint")


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return integer_divide(to_seconds(timestamp), seconds)


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the fixed-width time bucket containing the timestamp."""
    return expr(_ORIGIN) + (time_bucket_index(timestamp, seconds) * seconds).cast(
        "interval second"
    )


def day_index_to_date(day_index: Column | str) -> Column:
    """Convert a daily bucket index to its date."""
    return date_add(to_date(expr(_ORIGIN)), as_column(day_index).cast("int"))


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Return the integer quotient, exact over the full ``bigint`` range."""
    return call_function("div", as_column(dividend), lit(divisor))
