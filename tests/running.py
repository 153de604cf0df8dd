"""Test helpers to simulate large inputs, read execution metrics and run jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import sizing, skew

_MAX_CONCURRENT_JOBS = 6


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing, and apply skew handling to small inputs."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        mock.patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=2),
        mock.patch.object(sizing, "_MIN_SOURCE_BYTES_PER_TASK", 1),
    ):
        yield


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows scanned from files, before filtering. The plan must not contain a shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows written by all shuffles in the plan."""

    def sum_shuffle_records(node) -> int:
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        children = node.children()
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", False):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_largest_task_rows(df: DataFrame) -> int:
    """Return the maximum number of rows output by any task in the plan's final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Return a future of ``check(name)`` for each selected test that uses the requesting fixture.

    Jobs on small inputs are dominated by single-threaded query planning, so run them concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, name) for name in names}
