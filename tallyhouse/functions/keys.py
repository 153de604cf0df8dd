"""Key formats for the result table and the wide-column table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    substr,
)

from tallyhouse.functions.text import as_column, matches

# Result keys are one of these prefixes followed by a page or by a buyer age.
CLICK_PREFIX = "click+"
BUY_PREFIX = "buy+"

# Row numbers are zero-padded to this width so that keys sort in numeric order.
ROW_NUMBER_DIGITS = 9


def result_key(prefix: str, dimension: Column | str) -> Column:
    """Build the result key for a page's click count or a buyer age's total spend."""
    return concat(lit(prefix), as_column(dimension).cast("string"))


def key_prefix() -> Column:
    """Build the ``uid-buy_time`` row key prefix, which keeps a user's orders contiguous."""
    return concat("uid", lit("-"), "buy_time")


def numbered_rowkey(number: Column | str, digits: int = ROW_NUMBER_DIGITS) -> Column:
    """Build a ``uid-buy_time-number`` row key. The number is zero-padded but never truncated."""
    number_str = as_column(number).cast("string")
    padded = lpad(number_str, greatest(length(number_str), lit(digits)), "0")
    return concat(key_prefix(), lit("-"), padded)


def rowkey_number(rowkey: Column | str) -> Column:
    """Extract the trailing number of a numbered row key, or null for other key formats."""
    return regexp_extract(rowkey, r"-([0-9]{9,18})\z", 1).try_cast("bigint")


def rowkey_agrees(rowkey: Column | str) -> Column:
    """Check whether a key is ``uid-buy_time`` followed by a row number or a copy number."""
    rowkey, prefix = as_column(rowkey), key_prefix()
    suffix = substr(rowkey, length(prefix) + 1)
    is_valid = rowkey.startswith(prefix) & matches(suffix, "-[0-9]{9,}|[0-9]{1,3}")
    return coalesce(is_valid, lit(False))
