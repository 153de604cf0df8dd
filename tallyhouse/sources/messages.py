"""Parsing and validation for click and order topic messages.

Both are keyed by uid. A click's value is ``click_time,pid``; an order's is ``uid,price,discount``.
All transformations are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, size, split, when

from tallyhouse.functions.text import money, real_time, split_fields
from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.parsing import with_parsed

# Topic names.
CLICK_TOPIC = "t_click"
ORDER_TOPIC = "t_order"

# A session ends when the gap between a visitor's consecutive clicks exceeds this.
SESSION_GAP = 30 * MINUTE

OFFSET_COLUMNS = ("partition_id", "msg_offset")
# Clicks sort before orders with the same timestamp.
EVENT_SORT_COLUMNS = ("at", "is_order", *OFFSET_COLUMNS)
DEAD_LETTERS_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_key string, msg_value string, "
    "reason string"
)


def labelled(
    clicks: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Union the messages of one or both topics, adding a ``topic`` column."""
    topic_dfs = [
        messages.withColumn("topic", lit(topic))
        for topic, messages in ((CLICK_TOPIC, clicks), (ORDER_TOPIC, orders))
        if messages is not None
    ]
    if not topic_dfs:
        raise ValueError("give the click messages, the order messages or both")
    return (
        topic_dfs[0] if len(topic_dfs) == 1 else topic_dfs[0].unionByName(topic_dfs[1])
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the click ``pid``, order ``amount`` or rejection ``reason`` to labelled messages."""
    is_click = col("topic") == CLICK_TOPIC
    parsed = with_parsed(
        messages.withColumn("fields", split_fields("msg_value")),
        is_short=size("fields") < when(is_click, 2).otherwise(3),
        pid=when(is_click, get("fields", 1)),
        price=when(~is_click, money(get("fields", 1))),
        discount=when(~is_click, money(get("fields", 2))),
    )
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(col("is_short"), "too_few_fields")
        .when(~is_click & col("price").isNull(), "bad_price")
        .when(~is_click & col("discount").isNull(), "bad_discount")
    )
    amount = col("price") - col("discount")
    return parsed.select(
        *messages.columns, "pid", amount.alias("amount"), reason.alias("reason")
    )


def dead_letters(decoded_messages: DataFrame) -> DataFrame:
    """Return rejected messages unchanged, with their topic, partition, offset and reason."""
    rejected = decoded_messages.filter(col("reason").isNotNull())
    return rejected.select("topic", *OFFSET_COLUMNS, "msg_key", "msg_value", "reason")


def extract_clicked_page() -> Column:
    """Extract the page ID used for click totals, or null if the message is malformed."""
    return get(split_fields("msg_value"), 1)


def page_clicks(messages: DataFrame) -> DataFrame:
    """Parse clicks for the totals: any value with a second field, regardless of key or time."""
    clicks = with_parsed(messages, pid=extract_clicked_page())
    return clicks.filter(col("pid").isNotNull()).select(
        col("msg_key").alias("uid"), "pid", "arrived_at", *OFFSET_COLUMNS
    )


def parse_timestamped_clicks(messages: DataFrame) -> DataFrame:
    """Parse clicks with a valid ``click_time`` and a non-empty page ID; ``uid`` may be null."""
    clicks = with_parsed(
        messages.withColumn("fields", split("msg_value", ",", 3)),
        click_time=real_time(get("fields", 0)),
        pid=get("fields", 1),
    )
    return clicks.filter(col("click_time").isNotNull() & (col("pid") != "")).select(
        col("msg_key").alias("uid"), "click_time", "pid", "arrived_at", *OFFSET_COLUMNS
    )


def visitor_clicks(messages: DataFrame) -> DataFrame:
    """Parse timestamped clicks that have a non-null ``uid``."""
    return parse_timestamped_clicks(messages.filter(col("msg_key").isNotNull()))


def placed_orders(messages: DataFrame) -> DataFrame:
    """Parse orders with a valid price and discount. ``uid`` comes from the key, not the value."""
    orders = with_parsed(
        messages.withColumn("fields", split("msg_value", ",", 4)),
        price=money(get("fields", 1)),
        discount=money(get("fields", 2)),
    )
    return orders.filter(col("price").isNotNull() & col("discount").isNotNull()).select(
        col("msg_key").alias("uid"),
        "price",
        "discount",
        (col("price") - col("discount")).alias("amount"),
        "msg_value",
        "arrived_at",
        *OFFSET_COLUMNS,
    )


def build_event_timeline(messages: DataFrame) -> DataFrame:
    """Parse labelled messages into a single timeline of visitor clicks and orders.

    ``at`` is the event time for clicks and the arrival time for orders. Clicks have a ``pid``;
    orders have an ``amount`` and may have a null ``uid``.
    """
    is_order = col("topic") == ORDER_TOPIC
    events = with_parsed(
        messages.withColumn("fields", split("msg_value", ",", 4)),
        at=when(is_order, col("arrived_at")).otherwise(real_time(get("fields", 0))),
        pid=when(~is_order, get("fields", 1)),
        amount=when(is_order, money(get("fields", 1)) - money(get("fields", 2))),
    )
    is_valid_click = (
        col("msg_key").isNotNull() & col("at").isNotNull() & (col("pid") != "")
    )
    return events.filter(is_valid_click | col("amount").isNotNull()).select(
        col("msg_key").alias("uid"),
        "at",
        is_order.alias("is_order"),
        *OFFSET_COLUMNS,
        "pid",
        "amount",
    )
