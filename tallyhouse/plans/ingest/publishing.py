"""Publish click and order files as messages keyed by uid.

Field validation is left to consumers. Each message also carries a provisional partition (from its
file name) and offset (its line number), which the topic uses to preserve ordering.

With ``keep_unsent``, headers and lines with too few fields are retained so a whole file can be
audited in one pass. In that case, only rows flagged ``is_sent`` are messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, xxhash64

from tallyhouse.functions.text import split_fields
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sources.feeds import CLICK_FEED, ORDER_FEED, Feed
from tallyhouse.sources.messages import CLICK_TOPIC, ORDER_TOPIC, labelled
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.topics import FolderTopic, Topic


def click_messages(lines: DataFrame, keep_unsent: bool = False) -> DataFrame:
    """Build one ``click_time,pid`` message per accepted click line."""
    return _messages(CLICK_FEED, lines, ["click_time", "pid"], keep_unsent)


def order_messages(lines: DataFrame, keep_unsent: bool = False) -> DataFrame:
    """Build one ``uid,price,discount`` message per accepted order line."""
    return _messages(ORDER_FEED, lines, ["uid", "price", "discount"], keep_unsent)


def find_unpublishable_lines(
    click_lines: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return lines with too few fields to build a message."""
    return CLICK_FEED.rejected(click_lines).unionByName(
        ORDER_FEED.rejected(order_lines)
    )


def publish_files(
    click_lines: DataFrame,
    order_lines: DataFrame,
    click_topic: Topic,
    order_topic: Topic,
    quarantine: Quarantine,
    delivery: str | None = None,
) -> None:
    """Publish click and order files to their topics, raising if either publish fails.

    A retry with the same ``delivery`` ID skips any ``FolderTopic`` that already has the batch.
    """
    batch = Batch(delivery or uuid.uuid4().hex)
    quarantine.keep("lines", find_unpublishable_lines(click_lines, order_lines))
    click_topic.publish(click_messages(click_lines), batch)
    order_topic.publish(order_messages(order_lines), batch)


def publish_click_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click and order files as keyed messages and read them back from both topics."""
    scratch_dir = new_scratch_path(spark, "topics")
    click_topic = FolderTopic(spark, f"{scratch_dir}/{CLICK_TOPIC}")
    order_topic = FolderTopic(spark, f"{scratch_dir}/{ORDER_TOPIC}")
    lines = read_tables(spark, data_dir, "click_lines", "order_lines")
    publish_files(
        *lines, click_topic, order_topic, Quarantine(spark, f"{scratch_dir}/quarantine")
    )
    return labelled(click_topic.read(), order_topic.read()).select(
        "topic", "msg_key", "msg_value"
    )


def _messages(
    feed: Feed, lines: DataFrame, value_fields: list[str], keep_unsent: bool
) -> DataFrame:
    message_cols = [
        col("uid").alias("msg_key"),
        concat_ws(",", *value_fields).alias("msg_value"),
        xxhash64("file_name").alias("partition_id"),
        col("line_no").alias("msg_offset"),
        "file_name",
    ]
    if not keep_unsent:
        return feed.records(lines).select(message_cols)
    split_lines = with_parsed(lines, fields=split_fields("line_text"))
    records = split_lines.withColumns({name: feed.field(name) for name in feed.fields})
    is_sent = ~feed.is_skipped() & feed.fault().isNull()
    return records.select(*message_cols, is_sent.alias("is_sent"))
