"""Session bounce and conversion metrics by entry page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from tallyhouse.functions.text import total
from tallyhouse.functions.times import span
from tallyhouse.operators.look_back import tick
from tallyhouse.operators.runs import merge_runs, build_partial_runs
from tallyhouse.operators.sequences import number_bucket, with_running_aggregates
from tallyhouse.scratch import materialize
from tallyhouse.sources.messages import (
    OFFSET_COLUMNS,
    SESSION_GAP,
    placed_orders,
    visitor_clicks,
)
from tallyhouse.sources.tables import read_tables


def compute_session_outcomes(
    clicks: DataFrame, orders: DataFrame, session_gap: int = SESSION_GAP
) -> DataFrame:
    """Return each session's ``entry_pid``, ``clicks`` and totals for orders placed before timeout.

    Sessions and orders are unioned into one timeline, and each order is assigned to the most
    recently started session. This avoids a join on uid, which would produce the Cartesian product
    of a shared account's sessions and orders.
    """
    click = struct(col("click_time").alias("at"), *OFFSET_COLUMNS, "pid")
    runs = merge_runs(
        build_partial_runs(clicks, ["uid"], click, session_gap), ["uid"], session_gap
    )
    session_struct = struct(
        tick(col("last.at") + span(session_gap)).alias("timeout"),
        col("first.pid").alias("entry_pid"),
        col("events").alias("clicks"),
    )
    sessions = runs.select(
        "uid", tick("first.at").alias("tick"), session_struct.alias("visit")
    )
    orders_by_tick = orders.dropna(subset="uid").groupBy(
        "uid", tick("arrived_at").alias("tick")
    )
    order_totals = orders_by_tick.agg(
        count("*").alias("order_count"), total("amount").alias("amount")
    )
    timeline = materialize(sessions.unionByName(order_totals, allowMissingColumns=True))

    # Session rows have a null order_count, so they sort before orders with the same tick.
    sort_columns = ["tick", "order_count"]
    latest_session_agg = (F.max, col("visit"))
    sessionized = with_running_aggregates(
        timeline,
        ["uid"],
        sort_columns,
        [number_bucket("tick")],
        visit=latest_session_agg,
    )
    by_session = sessionized.filter(col("tick") <= col("visit.timeout")).groupBy(
        "uid", "visit"
    )
    outcomes = by_session.agg(
        zeroifnull(F.sum("order_count")).alias("order_count"),
        total("amount").alias("amount"),
    )
    return outcomes.select(
        "uid", "visit.entry_pid", "visit.clicks", "order_count", "amount"
    )


def aggregate_by_entry_page(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces (single-click sessions), conversions and spend by entry page."""
    page_stats = sessions.groupBy("entry_pid").agg(
        count("*").alias("visits"),
        count_if(col("clicks") == 1).alias("bounces"),
        count_if(col("order_count") > 0).alias("buying_visits"),
        F.sum("order_count").alias("order_count"),
        total("amount").alias("amount"),
    )
    return page_stats.withColumn("conversion", col("buying_visits") / col("visits"))


def entry_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounces, conversion rate and spend for the sessions that start on each page."""
    clicks, orders = read_tables(spark, data_dir, "click_topic", "order_topic")
    return aggregate_by_entry_page(
        compute_session_outcomes(visitor_clicks(clicks), placed_orders(orders))
    )
