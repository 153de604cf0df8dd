"""Funnel analysis: conversion and drop-off along a sequence of pages ending in an order.

Joining consecutive stages would cause row explosion for high-volume accounts. Instead, events are
aggregated to one row per user and ``tick``, then scanned once per candidate funnel start day. The
rows per user in a window partition are thus bounded by the length of a day plus the funnel window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import DAY, MINUTE, day_index_to_date, integer_divide
from tallyhouse.operators.look_back import tick
from tallyhouse.sources.messages import labelled, build_event_timeline
from tallyhouse.sources.tables import read_tables

_TICKS_PER_SECOND = 2
_TICKS_PER_DAY = _TICKS_PER_SECOND * DAY


def count_funnel_users(
    events: DataFrame, pages: Sequence[str], window_seconds: int
) -> DataFrame:
    """Count ``users`` per ``start_date`` and ``stage_no`` from ``build_event_timeline`` events.

    The stages are a click on each of ``pages`` (repeats allowed), followed by an order. A user
    reaches a stage if they have events for it and all earlier stages at strictly increasing times,
    with the first on the start date and the last at most ``window_seconds`` after the first.
    Other events may occur between stages.
    """
    if window_seconds < 0:
        raise ValueError("the window must not be negative")
    stage_conditions = [*(col("pid") == page for page in pages), col("is_order")]
    funnel_events = events.dropna(subset="uid").filter(
        col("is_order") | col("pid").isin(*pages)
    )
    stage_flags = funnel_events.groupBy("uid", tick("at").alias("tick")).agg(
        *[
            bool_or(condition).alias(f"is_stage_{stage}")
            for stage, condition in enumerate(stage_conditions, 1)
        ]
    )
    depths = _compute_funnel_depth(
        stage_flags, len(stage_conditions), _TICKS_PER_SECOND * window_seconds
    )
    stage_counts = [
        struct(
            lit(stage).alias("stage_no"), count_if(col("depth") >= stage).alias("users")
        )
        for stage in range(1, len(stage_conditions) + 1)
    ]
    daily_counts = depths.groupBy("day").agg(array(stage_counts).alias("stages"))
    return daily_counts.select(
        day_index_to_date("day").alias("start_date"), inline("stages")
    )


def purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    pages: str = "p1,p2,p6",
    window_minutes: int = 60,
) -> DataFrame:
    """Count daily users per funnel stage: the comma-separated pages in sequence, then an order."""
    events = build_event_timeline(
        labelled(*read_tables(spark, data_dir, "click_topic", "order_topic"))
    )
    return count_funnel_users(events, pages.split(","), window_minutes * MINUTE)


def _compute_funnel_depth(
    stage_flags: DataFrame, stage_count: int, window_ticks: int
) -> DataFrame:
    """Compute the maximum ``depth`` each ``uid`` reaches for each ``day`` they enter the funnel.

    Of all paths to a stage, the one that started latest leaves the most time for later stages, so
    a running maximum of ``began`` is the only state carried from one stage to the next.
    """
    event_day = integer_divide("tick", _TICKS_PER_DAY)
    earliest_start_day = integer_divide(
        greatest(col("tick") - window_ticks, lit(0)), _TICKS_PER_DAY
    )
    is_entry = col("is_stage_1") & (col("day") == event_day)
    progress = stage_flags.withColumn(
        "day", explode(sequence(earliest_start_day, event_day))
    ).withColumns({"began": when(is_entry, col("tick")), "depth": when(is_entry, 1)})
    user_day_window = Window.partitionBy("uid", "day").orderBy("tick")
    preceding_window = user_day_window.rangeBetween(Window.unboundedPreceding, -1)
    for stage in range(2, stage_count + 1):
        reaches_stage = col(f"is_stage_{stage}") & (
            col("tick") - col("began") <= window_ticks
        )
        progress = progress.withColumn(
            "began", F.max("began").over(preceding_window)
        ).withColumns(
            {
                "began": when(reaches_stage, col("began")),
                "depth": when(reaches_stage, stage).otherwise(col("depth")),
            }
        )
    return (
        progress.dropna(subset="depth")
        .groupBy("uid", "day")
        .agg(F.max("depth").alias("depth"))
    )
