"""Hot key detection, so that joins and windows can split groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, lit, xxhash64

from tallyhouse.operators.sizing import get_shuffle_partitions

# Smaller groups do not cause stragglers, regardless of their share of the data.
MIN_HOT_ROWS = 50_000
# Large enough to sample about 100 rows from even the smallest hot group.
SAMPLE_FRACTION = 0.002

_SALT_BUCKETS_PER_PARTITION = 4
# Sampled key counts at or below this threshold may be sampling noise.
_SAMPLE_NOISE_THRESHOLD = 10


def estimate_salt_buckets(rows: DataFrame, *hashes: Column) -> dict[int, int]:
    """Return a mapping from each hot group's hash to the number of salt buckets it needs.

    Each of ``hashes`` defines one grouping of the rows. A bucket is a quarter of an average shuffle
    partition, so a grouping has at most four hot groups per partition regardless of data size.
    Counts are estimated from a sample, which affects only partitioning and never a job's results.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    total_key = lit(None)
    sample = rows.sample(SAMPLE_FRACTION, seed=0)
    grouped = sample.select(explode(array(total_key, *hashes)).alias("group")).groupBy(
        "group"
    )
    candidates = grouped.count().filter(col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
    top_counts = dict(
        candidates.orderBy(desc("count"), "group").take(len(hashes) * num_buckets + 1)
    )
    sample_size = top_counts.pop(None, 0)
    buckets = {
        group: math.ceil(n * num_buckets / sample_size)
        for group, n in top_counts.items()
    }
    return {group: count for group, count in buckets.items() if count > 1}


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a non-null condition matching keys whose sampled row count exceeds one salt bucket.

    ``MIN_HOT_ROWS`` does not apply, so a key that dominates a small table is hot too.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    key_hash = xxhash64(*keys)
    counts = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("group"))
        .rollup("group")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count"), "group").take(num_buckets + 1))
    threshold = max(top_counts.pop(None, 0) / num_buckets, _SAMPLE_NOISE_THRESHOLD)
    return key_hash.isin(
        [group for group, count in top_counts.items() if count > threshold]
    )
