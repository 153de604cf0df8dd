"""Approximate distinct counts in bounded memory, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tallyhouse.functions.text import as_column

# 2**13 registers: at most 8 kB per sketch, for a standard error of about 1.2%.
REGISTER_BITS = 13


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a sketch, hashing first so that empty strings are counted."""
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)


def sketch_estimate(sketch: Column | str) -> Column:
    """Merge the sketches in a group and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
