"""Global sorting and row numbering, without an unpartitioned window.

Rows are range-partitioned, sorted and materialized once. Each partition's offset is then derived
from per-partition totals, and only those totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    when,
)

from tallyhouse.operators.sizing import choose_task_count
from tallyhouse.scratch import materialize


def sort_balanced(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort like ``df.orderBy(order)``, into partitions with similar row counts despite skew.

    A plain sort puts all rows with equal keys in one partition; here the input partition id breaks
    ties. Adaptive query execution also coalesces partitions by compressed size, which would merge a
    hot key's near-identical rows back into one task; an explicit partition count prevents that.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(choose_task_count(df), *order, "_origin")
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``start`` in ascending order; also return the row count."""
    partitioned = materialize(
        sort_balanced(df, order).select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = list(accumulate((row_count for _, row_count, _ in stats), initial=start))
    shifts = {
        part_id: offset - min_id for (part_id, _, min_id), offset in zip(stats, offsets)
    }
    numbered = _with_range_value(partitioned, shifts).select(
        *df.columns, (col("_serial") + col("_value")).alias(output_col)
    )
    return numbered, offsets[-1] - start


def build_rank_summary(
    df: DataFrame, key: str, weight: str, accuracy: int = 2048
) -> DataFrame:
    """Build a weighted quantile summary with rank error at most ``2 / accuracy`` of the total.

    Each task sorts its rows locally and keeps one per stride, so only the summary is shuffled. The
    stride doubles as the task sees more rows, so no row count is needed up front. Rows with a
    weight above 1 are always kept.
    """
    is_unit_weight = col(weight) == 1
    sorted_df = df.select(key, weight).sortWithinPartitions(is_unit_weight, key)
    local_row_number = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    exponent = floor(log2(greatest(col("_seen") / accuracy, lit(1))))
    stride = when(is_unit_weight, F.pow(lit(2), exponent).cast("bigint")).otherwise(1)
    sampled = sorted_df.withColumn("_seen", local_row_number).filter(
        col("_seen") % stride == 0
    )
    return sampled.groupBy(key).agg(F.sum(col(weight) * stride).alias(weight))


def weighted_split_points(
    df: DataFrame, key: str, weight: str, num_buckets: int
) -> DataFrame:
    """Return ``split_no`` and the ``key`` at each weighted quantile ``split_no / num_buckets``.

    ``df`` has one row per key. Only partitions that contain a split point are read again.
    """
    if num_buckets < 2:
        raise ValueError("splitting needs at least two pieces")
    partitioned = materialize(
        df.orderBy(key).withColumn("_range", spark_partition_id())
    )
    stats = sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = list(accumulate((part_weight for _, part_weight in stats), initial=0))
    targets = [math.ceil(offsets[-1] * i / num_buckets) for i in range(1, num_buckets)]
    selected_offsets = {
        part_id: offset
        for (part_id, part_weight), offset in zip(stats, offsets)
        if any(offset < target <= offset + part_weight for target in targets)
    }
    running_sum = col("_value") + F.sum(weight).over(
        Window.partitionBy("_range").orderBy(key)
    )
    split_numbers = transform(
        lit(targets),
        lambda target, index: when(
            target.between(col("_reached") - col(weight) + 1, col("_reached")),
            index + 1,
        ),
    )
    cumulative = _with_range_value(partitioned, selected_offsets).withColumn(
        "_reached", running_sum
    )
    return cumulative.select(
        explode(array_compact(split_numbers)).alias("split_no"), key
    )


def _with_range_value(df: DataFrame, values: dict[int, int]) -> DataFrame:
    """Keep the partitions in ``values`` and add their ``_value``, one per shuffle partition."""
    lookup_table = pa.table(
        {
            "_range": pa.array(values, pa.int32()),
            "_value": pa.array(values.values(), pa.int64()),
        }
    )
    return df.join(broadcast(df.sparkSession.createDataFrame(lookup_table)), "_range")
