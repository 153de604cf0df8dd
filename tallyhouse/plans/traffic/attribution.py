"""Attribute spend to pages using last-click or multi-touch (removal effect) attribution."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.text import TOTAL_TYPE, total
from tallyhouse.functions.times import DAY, integer_divide, span
from tallyhouse.operators.look_back import tick, with_recent_clicks
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.sequences import (
    time_buckets,
    with_previous,
    with_running_aggregates,
)
from tallyhouse.operators.skew import build_hot_key_condition
from tallyhouse.scratch import materialize
from tallyhouse.sources.messages import (
    EVENT_SORT_COLUMNS,
    SESSION_GAP,
    labelled,
    placed_orders,
    build_event_timeline,
    visitor_clicks,
)
from tallyhouse.sources.tables import read_tables

# Clicked pages never have an empty ID, so the empty string is a safe sentinel for an order step.
_CONVERSION_STATE = ""


def attribute_spend_to_last_click(
    clicks: DataFrame, orders: DataFrame, lookback: int = DAY
) -> DataFrame:
    """Aggregate orders and spend by the buyer's last clicked page within ``lookback`` seconds.

    Orders with no click in that window are grouped under a null ``pid``.
    """
    orders_by_tick = orders.groupBy("uid", tick("arrived_at").alias("tick")).agg(
        count("*").alias("order_count"), total("amount").alias("amount")
    )
    is_hot_key = build_hot_key_condition(
        clicks.select("uid").union(orders.select("uid")), ["uid"]
    )
    attributed = with_recent_clicks(
        orders_by_tick,
        clicks,
        ["uid"],
        lookback,
        slot=4 * lookback,
        hot_keys=is_hot_key,
    )
    return attributed.groupBy(col("last_pid").alias("pid")).agg(
        F.sum("order_count").alias("order_count"), total("amount").alias("amount")
    )


def build_path_steps(events: DataFrame, session_gap: int = SESSION_GAP) -> DataFrame:
    """Split each user's time-ordered events into paths that end at an order or a session timeout.

    Each step has a ``pid``, the preceding page as ``source`` (null on the first step of a path)
    and, for orders, an ``amount``.
    """
    events = events.fillna({"pid": _CONVERSION_STATE})
    is_same_session = col("at") <= col("previous_at") + span(session_gap)
    source = when(
        is_same_session & (col("previous_pid") != _CONVERSION_STATE),
        col("previous_pid"),
    )
    steps = with_previous(
        events,
        ["uid"],
        EVENT_SORT_COLUMNS,
        time_buckets(EVENT_SORT_COLUMNS),
        ["pid", "at"],
    )
    return steps.select(*events.columns, source.alias("source"))


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Attribute the spend of converting paths to pages in proportion to their removal effects.

    ``paths`` counts the paths that contain a page, all of which are assumed to drop off if it is
    removed. ``removal_effect`` is the fraction of all converting paths that would be lost, and
    ``order_probability`` is the conversion rate of the page's own paths. ``attributed_amount`` is
    allocated in whole cents and sums exactly to the total. Direct spend, with no preceding click
    on its path, is reported under a null ``pid``.
    """
    steps = materialize(build_path_steps(events))
    path_id_agg = (F.sum, col("source").isNull().cast("bigint"))
    transitions = steps.filter(~col("source").eqNullSafe(col("pid")))
    with_path_id = with_running_aggregates(
        transitions,
        ["uid"],
        EVENT_SORT_COLUMNS,
        time_buckets(EVENT_SORT_COLUMNS),
        path=path_id_agg,
    )
    path_states = materialize(with_path_id.select("uid", "path", "pid").distinct())
    is_order = col("pid") == _CONVERSION_STATE
    converting_paths = path_states.filter(is_order).select(
        "uid", "path", lit(True).alias("orders")
    )
    paths_by_page = (
        path_states.filter(~is_order)
        .join(converting_paths, ["uid", "path"], "left")
        .groupBy("pid")
    )
    page_stats = materialize(
        paths_by_page.agg(count("*").alias("paths"), count("orders").alias("lost"))
    )

    grouped_orders = steps.filter(is_order).groupBy(
        col("source").isNotNull().alias("follows_path")
    )
    spend = materialize(
        grouped_orders.agg(count("*").alias("orders"), total("amount").alias("amount"))
    )
    _, path_order_count, path_spend = spend.filter("follows_path").first() or (
        True,
        1,
        Decimal(0),
    )
    total_lost_orders = page_stats.agg(F.sum("lost")).first()[0] or 1
    attributed = _allocate_spend(page_stats, path_spend, total_lost_orders).select(
        "pid",
        "paths",
        (col("lost") / col("paths")).alias("order_probability"),
        (col("lost") / path_order_count).alias("removal_effect"),
        (col("lost") / total_lost_orders).alias("spend_share"),
        "attributed_amount",
    )
    direct_spend = spend.filter(~col("follows_path")).select(
        col("amount").alias("attributed_amount")
    )
    return attributed.unionByName(direct_spend, allowMissingColumns=True)


def spend_by_last_clicked_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute net spend to the last page each buyer clicked before ordering."""
    clicks, orders = read_tables(spark, data_dir, "click_topic", "order_topic")
    return attribute_spend_to_last_click(visitor_clicks(clicks), placed_orders(orders))


def page_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute net spend to pages by how much removing each one would reduce conversions."""
    clicks, orders = read_tables(spark, data_dir, "click_topic", "order_topic")
    return compute_removal_effects(build_event_timeline(labelled(clicks, orders)))


def _allocate_spend(
    page_stats: DataFrame, spend: Decimal, total_lost_orders: int
) -> DataFrame:
    """Allocate spend in proportion to ``lost``, rounding to cents by largest remainder."""
    cents_per_order, remainder_cents = divmod(int(spend * 100), total_lost_orders)
    numerator = col("lost").cast("decimal(19,0)") * remainder_cents
    floored = page_stats.withColumns(
        {
            "cents": integer_divide(numerator, total_lost_orders),
            "shortfall": -(numerator % total_lost_orders),
        }
    )
    unallocated_cents = remainder_cents - (floored.agg(F.sum("cents")).first()[0] or 0)
    ranked, _ = number_rows(floored, ["shortfall", "pid"], "place")
    base_cents = lit(Decimal(cents_per_order)) * col("lost")
    cents = base_cents + col("cents") + (col("place") < unallocated_cents).cast("int")
    amount = cents.cast("decimal(28,0)") * Decimal("0.01")
    return ranked.withColumn("attributed_amount", amount.cast(TOTAL_TYPE))
