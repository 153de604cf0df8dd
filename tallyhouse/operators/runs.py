"""Sessionization: split each key's events into runs wherever inactivity exceeds a given gap.

A run consists of its key, its ``first`` and ``last`` event and its count of ``events``. An event
is a struct that starts with the timestamp ``at`` and sorts in event order. Runs can be merged
incrementally in any order, so a late-arriving event can connect two existing runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.functions.times import time_bucket_index, span


def build_partial_runs(
    df: DataFrame, keys: Sequence[str], event: Column, gap: int
) -> DataFrame:
    """Build one run per key and ``gap``-second time bucket, whose events are all within the gap.

    This is a plain aggregation, and reduces even a hot key to one row per bucket.
    """
    events = df.select(*keys, event.alias("event"))
    grouped = events.groupBy(*keys, time_bucket_index("event.at", gap).alias("slot"))
    runs = grouped.agg(
        F.min("event").alias("first"),
        F.max("event").alias("last"),
        count("*").alias("events"),
    )
    return runs.drop("slot")


def merge_runs(runs: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's runs that overlap or are at most ``gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("starts")
    max_previous_end = F.max("last.at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = coalesce(col("starts") > max_previous_end + span(gap), lit(True))
    numbered = (
        runs.withColumn("starts", col("first.at"))
        .withColumn("opens", is_new_run)
        .withColumn("run", count_if("opens").over(window))
    )
    merged = numbered.groupBy(*keys, "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    return merged.drop("run")
