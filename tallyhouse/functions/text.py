"""Strict parsers for comma-separated text.

Spark's built-in casts accept padded numbers, exponents and partial dates. These parsers each accept
one format and return null otherwise, so malformed input never becomes a plausible value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    rtrim,
    split,
    substring_index,
    when,
)

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MONEY_DIGITS = 16

# Accepted formats for monetary amounts, monetary totals, small integers, dates and times of day.
MONEY_PATTERN = "[+-]?[0-9]{1,16}([.][0-9]{1,2})?"
TOTAL_PATTERN = "[+-]?[0-9]{1,26}([.][0-9]{1,2})?"
INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def split_fields(text: Column | str) -> Column:
    """Split on commas and drop trailing empty fields, with no quote handling or trimming."""
    line = _strip_trailing_commas(text)
    return when(line == "", array().cast("array<string>")).otherwise(split(line, ","))


def has_fields(text: Column | str, count: int) -> Column:
    """Check for at least ``count`` fields, at a fraction of the cost of ``split_fields``."""
    line = _strip_trailing_commas(text)
    return octet_length(substring_index(line, ",", count - 1)) < octet_length(line)


def money(text: Column | str) -> Column:
    """Parse a monetary amount with up to 16 integer digits and two decimal places."""
    return _cast_if_matches(text, MONEY_PATTERN, MONEY_TYPE)


def large_sum(text: Column | str) -> Column:
    """Parse a monetary total, allowing ten more digits than a single amount."""
    return _cast_if_matches(text, TOTAL_PATTERN, TOTAL_TYPE)


def integer(text: Column | str) -> Column:
    """Parse an integer of up to nine digits."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def real_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def real_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return _cast_if_matches(text, f"{DATE_PATTERN} {TIME_PATTERN}", "timestamp_ntz")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def _strip_trailing_commas(text: Column | str) -> Column:
    # Trim conditionally: rtrim scans every character, and few lines end with a comma.
    text = as_column(text)
    return when(text.endswith(","), rtrim(text, lit(","))).otherwise(text)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), as_column(text).try_cast(data_type))
