"""Aggregate a visitor's clicks over a lookback window, without a range join.

A range join multiplies a busy account's orders by its clicks. Here clicks are unioned with the
query times and sorted, and running aggregates compute all results in one pass. A hot key's clicks
are pre-aggregated to one row per second and partitioned into time buckets that overlap by the
lookback, so its rows per task are bounded by the seconds in a bucket. Keys known not to be hot
skip both steps, and their clicks are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    last,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.text import as_column
from tallyhouse.functions.times import integer_divide, to_seconds, time_bucket_start
from tallyhouse.operators.sizing import choose_task_count


def tick(time: Column | str) -> Column:
    """Encode a timestamp at click resolution: twice its whole seconds, plus 1 for any fraction."""
    return to_seconds(time) * 2 + (as_column(time) > time_bucket_start(time, 1)).cast(
        "int"
    )


def with_recent_clicks(
    query_times: DataFrame,
    clicks: DataFrame,
    keys: Sequence[str],
    reach: int,
    slot: int,
    hot_keys: Column | None = None,
) -> DataFrame:
    """Summarise the clicks in the ``reach`` seconds up to each query time, both bounds inclusive.

    ``query_times`` has one row per key and ``tick``; ``clicks`` has the keys, ``click_time`` in
    whole seconds, and ``pid``. Adds the count ``recent_clicks``, and the ``last_click`` with its
    ``last_pid`` (the smallest on ties). ``slot`` is the time bucket size in seconds, and must be
    at least ``reach``.

    ``hot_keys`` comes from ``build_hot_key_condition``; if omitted, every key is treated as hot.
    It does not affect the result, and costs a second scan of the clicks if any key is hot.
    """
    if slot < reach:
        raise ValueError("a slot must be at least as long as the reach")
    is_hot = lit(True) if hot_keys is None else hot_keys

    def get_bucket(ticks: Column | str) -> Column:
        return when(is_hot, integer_divide(ticks, 2 * slot)).otherwise(0)

    hot_clicks = (
        clicks.filter(is_hot)
        .groupBy(*keys, "click_time")
        .agg(count("*").alias("_clicks"), F.min("pid").alias("_pid"))
    )
    non_hot_clicks = clicks.filter(~is_hot).select(
        *keys, "click_time", lit(1).alias("_clicks"), col("pid").alias("_pid")
    )
    overlapping_buckets = sequence(
        get_bucket("tick"), get_bucket(col("tick") + 2 * reach)
    )
    events = (
        hot_clicks.unionByName(non_hot_clicks)
        .withColumn("tick", to_seconds("click_time") * 2)
        .withColumn("_slot", explode(overlapping_buckets))
    )
    timeline = query_times.withColumn("_slot", get_bucket("tick")).unionByName(
        events, allowMissingColumns=True
    )
    if hot_keys is not None:
        # Unaggregated clicks compress well, so tasks sized by bytes would sort too many rows.
        timeline = timeline.repartition(choose_task_count(timeline), *keys, "_slot")

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("tick")
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -2 * reach - 1
    )
    running_count = coalesce(F.sum("_clicks").over(running_window), lit(0))
    expired_count = coalesce(F.sum("_clicks").over(expired_window), lit(0))
    # Within a tick, the smallest pid sorts last among the clicks, followed by the query row.
    pid_window = bucket_window.orderBy("tick", desc_nulls_last("_pid"))
    last_tick = F.max(when(col("_clicks").isNotNull(), col("tick"))).over(pid_window)
    last_pid = last("_pid", ignorenulls=True).over(pid_window)
    windowed = timeline.withColumns(
        {
            "recent_clicks": running_count - expired_count,
            "last_click": last("click_time", ignorenulls=True).over(running_window),
            "last_pid": when(col("tick") - last_tick <= 2 * reach, last_pid),
        }
    )
    has_recent_clicks = col("recent_clicks") > 0
    return windowed.filter(col("_clicks").isNull()).select(
        *query_times.columns,
        "recent_clicks",
        when(has_recent_clicks, col("last_click")).alias("last_click"),
        "last_pid",
    )
