"""Exact distinct counts per key, without shuffling one row per distinct value.

``count_distinct`` shuffles one row per key and value, duplicating the key and all other
aggregates. Here a non-hot key's values are shuffled as one set per task. A hot key's set may not
fit in a task, so its values are hashed into as many buckets as there are shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, size, xxhash64

from tallyhouse.operators.sizing import get_shuffle_partitions


def distinct_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_hot: Column,
    *aggregates: Column,
) -> DataFrame:
    """Compute per-key subtotals of ``aggregates`` and ``value_count``, the non-null distinct count.

    Only keys matching ``is_hot`` (from ``build_hot_key_condition``) have multiple subtotals. These
    cover disjoint values, so their counts can be summed. Hot keys are scanned separately, which
    keeps their rows out of the sort for the other keys.
    """
    set_size = size(collect_set(value_col)).alias("value_count")
    bucket = pmod(xxhash64(value_col), lit(get_shuffle_partitions(df.sparkSession)))
    non_hot_df = df.filter(~is_hot).groupBy(*keys).agg(*aggregates, set_size)
    hot_df = (
        df.filter(is_hot)
        .groupBy(*keys, bucket.alias("_slice"))
        .agg(*aggregates, set_size)
    )
    return non_hot_df.unionByName(hot_df.drop("_slice"))


@contextmanager
def sets_by_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily force sort-based aggregation for sets. With many keys, object hash aggregation
    falls back to sorting anyway, but also copies each row's key, using about 50% more memory.
    """
    conf_key = "spark.sql.execution.useObjectHashAggregateExec"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, False)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
