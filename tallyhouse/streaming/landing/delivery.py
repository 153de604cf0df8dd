"""Publish click and order files as they arrive, and record a delivery receipt for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, octet_length, when

from tallyhouse.plans.ingest.publishing import (
    click_messages,
    order_messages,
    find_unpublishable_lines,
)
from tallyhouse.scratch import cached, new_scratch_path
from tallyhouse.sinks.folders import AppendTable, Batch
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.feeds import REJECTED_LINES_SCHEMA
from tallyhouse.sources.messages import CLICK_TOPIC, ORDER_TOPIC, labelled
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.text_files import number_lines
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.streaming.job import MicroBatchJob

# Each file has one row per published message key, plus a null-key row for its remaining lines.
RECEIPTS_SCHEMA = (
    "topic string, file_name string, msg_key string, messages bigint, value_bytes bigint, "
    "last_line_no bigint, data_lines bigint"
)

_MESSAGE_BUILDERS = {CLICK_TOPIC: click_messages, ORDER_TOPIC: order_messages}


class FilePublisher(MicroBatchJob):
    """Publishes lines, labelled with their target topic, as keyed messages."""

    def __init__(
        self, spark: SparkSession, folder: str, click_topic: Topic, order_topic: Topic
    ):
        super().__init__(spark, folder)
        self.topics = {CLICK_TOPIC: click_topic, ORDER_TOPIC: order_topic}
        self.rejected = AppendTable(
            spark, f"{folder}/quarantine/lines", REJECTED_LINES_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # Populate the cache first, or the two quarantine scans would each read the source.
            batch_df.select().write.format("noop").mode("append").save()
            numbered_lines = number_lines(batch_df)
            lines_by_topic = {
                topic: numbered_lines.filter(col("topic") == topic)
                for topic in self.topics
            }
            self.rejected.append(
                find_unpublishable_lines(
                    lines_by_topic[CLICK_TOPIC], lines_by_topic[ORDER_TOPIC]
                ),
                batch,
            )
            for topic, topic_lines in lines_by_topic.items():
                self.deliver(topic, topic_lines, batch)

    def deliver(self, topic: str, lines: DataFrame, batch: Batch) -> None:
        """Publish the batch's lines for one topic."""
        self.topics[topic].publish(_MESSAGE_BUILDERS[topic](lines), batch)

    def result(self) -> DataFrame:
        return labelled(
            self.topics[CLICK_TOPIC].read(), self.topics[ORDER_TOPIC].read()
        )


class FileDelivery(FilePublisher):
    """A publisher that writes a delivery receipt immediately after publishing to each topic.

    Lines with a receipt are never republished, even if the other topic then fails. Duplicates occur
    only on a broker, after a crash between publishing and writing the receipt. Receipts record the
    message keys because a file staged in a table may span several batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, click_topic: Topic, order_topic: Topic
    ):
        super().__init__(spark, folder, click_topic, order_topic)
        self.receipts = SnapshotTable(spark, f"{folder}/receipts", RECEIPTS_SCHEMA)

    def deliver(self, topic: str, lines: DataFrame, batch: Batch) -> None:
        topic_batch = Batch(f"{batch.writer}/{topic}", batch.number)
        if not self.receipts.includes(topic_batch):
            super().deliver(topic, lines, batch)
            self.receipts.append(_build_receipts(topic, lines), topic_batch)

    def result(self) -> DataFrame:
        """Return one receipt per non-empty file, even if it produced no messages."""
        receipts = self.receipts.read().fillna(0, ["messages", "value_bytes"])
        return receipts.groupBy("topic", "file_name").agg(
            F.sum("messages").alias("messages"),
            count_distinct("msg_key").alias("key_count"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("last_line_no").alias("last_line_no"),
            (F.sum("data_lines") - F.sum("messages")).alias("rejected_lines"),
        )


def stream_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all click and order files to their topics and return the per-file receipts."""
    folder = new_scratch_path(spark, "delivery")
    topics = [
        FolderTopic(spark, f"{folder}/topics/{name}")
        for name in (CLICK_TOPIC, ORDER_TOPIC)
    ]
    line_streams = [
        replay_table(spark, data_dir, name) for name in ("click_lines", "order_lines")
    ]
    return (
        FileDelivery(spark, folder, *topics)
        .catch_up(labelled(*line_streams))
        .drop("rejected_lines")
    )


def _build_receipts(topic: str, lines: DataFrame) -> DataFrame:
    outcomes = _MESSAGE_BUILDERS[topic](lines, keep_unsent=True)
    is_sent = col("is_sent")
    line_no = col("msg_offset")
    receipts = outcomes.groupBy(
        "file_name", when(is_sent, col("msg_key")).alias("msg_key")
    ).agg(
        count_if(is_sent).alias("messages"),
        F.sum(when(is_sent, octet_length("msg_value"))).alias("value_bytes"),
        F.max(when(is_sent, line_no)).alias("last_line_no"),
        count_if(~is_sent & (line_no != 1)).alias("rejected"),
    )
    data_lines = col("messages") + col("rejected")
    return receipts.withColumns({"topic": lit(topic), "data_lines": data_lines})
