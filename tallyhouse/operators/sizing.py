"""Broadcast and partitioning decisions based on size estimates that need no Spark job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# A hash table or sort of this many narrow rows uses tens of megabytes.
ROWS_PER_TASK = 500_000

_MIN_SOURCE_BYTES_PER_TASK = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(_get_optimized_plan(table)) <= threshold


def choose_task_count(rows: DataFrame) -> int:
    """Choose a task count by source size, from one per core up to one per shuffle partition."""
    spark = rows.sparkSession
    sources = _get_optimized_plan(rows).collectLeaves()
    size_bytes = sum(
        _estimate_size_bytes(sources.apply(index)) for index in range(sources.size())
    )
    num_tasks = math.ceil(size_bytes / _MIN_SOURCE_BYTES_PER_TASK)
    return min(
        max(num_tasks, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition an estimated ``count`` rows by key, to at most about ``ROWS_PER_TASK`` per task.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one task, and a
    high-cardinality aggregation holds them all in memory. Each key must have few rows; an
    aggregation or window within the keys then needs no further shuffle.
    """
    if count <= ROWS_PER_TASK:
        return rows
    num_tasks = max(
        math.ceil(count / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartition(num_tasks, *keys)


def _get_optimized_plan(rows: DataFrame):
    # PySpark prints plan statistics in ``explain("cost")``, but has no API that returns them.
    return rows._jdf.queryExecution().optimizedPlan()


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
