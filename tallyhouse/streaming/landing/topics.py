"""Persist messages beyond the broker's retention period, in an archive or a dead-letter queue.

Each job is stateless and writes a single table, so Spark's built-in file sink, which logs the
files of every batch, is enough for exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.messages import (
    DEAD_LETTERS_SCHEMA,
    dead_letters,
    decode_messages,
    labelled,
)
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import MESSAGES_SCHEMA
from tallyhouse.streaming.job import StreamJob


class DeadLetterQueue(StreamJob):
    """Stores topic-labelled messages that cannot be aggregated, for repair and republishing."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dead_letters(decode_messages(stream))

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/messages")

    def result(self) -> DataFrame:
        return self.spark.read.schema(DEAD_LETTERS_SCHEMA).parquet(
            f"{self.folder}/messages"
        )


class TopicArchive(StreamJob):
    """Archives all topic-labelled messages unchanged, partitioned by topic and arrival date."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("arrival_date", to_date("arrived_at"))

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").option(
            "path", f"{self.folder}/messages"
        )
        return parquet_writer.partitionBy("topic", "arrival_date")

    def messages(self) -> DataFrame:
        """Read the archive in the topic-labelled format a backfill uses to rebuild the totals."""
        schema = f"{MESSAGES_SCHEMA}, topic string, arrival_date date"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/messages")

    def result(self) -> DataFrame:
        """Return the archive manifest: message statistics per topic, date and topic partition."""
        grouped = self.messages().groupBy("topic", "arrival_date", "partition_id")
        return grouped.agg(
            count("*").alias("messages"),
            count_if(col("msg_value").isNull()).alias("null_values"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return the dead-letter table."""
    job = DeadLetterQueue(spark, new_scratch_path(spark, "dead-letters"))
    return job.catch_up(_replay_topics(spark, data_dir))


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics into the archive and return its manifest."""
    job = TopicArchive(spark, new_scratch_path(spark, "archive"))
    return job.catch_up(_replay_topics(spark, data_dir))


def _replay_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(
        replay_table(spark, data_dir, "click_topic"),
        replay_table(spark, data_dir, "order_topic"),
    )
