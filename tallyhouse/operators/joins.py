"""Skew-resistant equi-joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
the next operator does not rely on the join's partitioning. A lookup against a table first reduced
to one row per key does not qualify, so hot keys are detected and salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.skew import estimate_salt_buckets


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``lookup_df`` if worthwhile, keeping at least every row whose key occurs in ``df``.

    When a small input is joined to a large table, such as a micro-batch to the users table, a
    broadcast semi-join filters the table at the scan, so unmatched rows are never shuffled.
    """
    distinct_keys = df.select(*keys).distinct()
    if fits_broadcast(lookup_df) or not fits_broadcast(distinct_keys):
        return lookup_df
    return lookup_df.join(broadcast(distinct_keys), list(keys), "left_semi")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return ``df.join(lookup_df, keys, how)``, handling skewed join keys in ``df``.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled: each hot key's rows
    are salted, and only that key's lookup rows are replicated, once per salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched table rows: {how}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    salt = _Salt("_salt", df, keys)
    joined = salt.cut(df).join(salt.repeat(lookup_df), [*keys, *salt.columns], how)
    return joined.drop(salt.name)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys; ``right`` should be the smaller one.

    A key that is hot on both sides is salted on both, and each pair of rows matches exactly once.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys))
    left_salt = _Salt("_left_salt", left, keys)
    right_salt = _Salt("_right_salt", right, keys)
    left = right_salt.repeat(left_salt.cut(left))
    right = left_salt.repeat(right_salt.cut(right))
    joined = left.join(right, [*keys, *left_salt.columns, *right_salt.columns])
    return joined.drop(left_salt.name, right_salt.name)


class _Salt:
    """An extra join key that splits one side's hot keys into buckets. Omitted without hot keys."""

    def __init__(self, name: str, df: DataFrame, keys: Sequence[str]):
        self.name = name
        self._hash = xxhash64(*keys)
        self._slices = estimate_salt_buckets(df, self._hash)
        self.columns = [name] if self._slices else []

    def cut(self, df: DataFrame) -> DataFrame:
        # The salt must be deterministic so that a retried task assigns each row to the same bucket.
        # Hashing the columns distributes distinct rows; the partition id distributes duplicates.
        row_hash = xxhash64(*df.columns, spark_partition_id())
        return self._add(df, pmod(row_hash, "_slices"))

    def repeat(self, other_df: DataFrame) -> DataFrame:
        return self._add(other_df, explode(sequence(lit(0), col("_slices") - 1)))

    def _add(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self._slices:
            return df
        hot_keys = pa.table(
            {"_hash": list(self._slices), "_slices": list(self._slices.values())}
        )
        bucket_counts = broadcast(df.sparkSession.createDataFrame(hot_keys))
        joined = df.withColumn("_hash", self._hash).join(bucket_counts, "_hash", "left")
        return (
            joined.fillna(1, ["_slices"])
            .withColumn(self.name, salt)
            .drop("_hash", "_slices")
        )
