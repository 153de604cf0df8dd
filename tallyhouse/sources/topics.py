"""Topics with string keys and values, backed by Kafka or by a folder.

Both backends return ``msg_key``, ``msg_value``, ``partition_id``, ``msg_offset`` and
``arrived_at``, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    shiftrightunsigned,
    split_part,
    unix_micros,
    xxhash64,
)

from tallyhouse.locations import Location
from tallyhouse.sinks.folders import AppendTable, Batch, read_folders
from tallyhouse.sources.replay import stream_folder
from tallyhouse.sources.tables import MESSAGES_SCHEMA
from tallyhouse.sources.text_files import decode_uri_path

# A consumer starts at the earliest offset, the latest offset, or an ISO timestamp in UTC.
EARLIEST = "earliest"
LATEST = "latest"

# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


class Topic(Protocol):
    """Interface for publishing and consuming keyed messages."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish messages in offset order per key and partition, raising on any failure."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_after(self, offsets: DataFrame) -> DataFrame:
        """Read messages after each segment's ``last_offset``, adding a ``segment`` column.

        A segment is the unit by which a topic can skip previously consumed messages.
        """

    def stream(self) -> DataFrame:
        """Stream messages as they arrive."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = AppendTable(spark, path, MESSAGES_SCHEMA)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages with their original ``msg_offset`` and batch-specific partition IDs.

        This keeps (partition, offset) pairs unique even if a later batch reuses the same ones.
        """
        partition_hash = xxhash64("partition_id", lit(batch.writer), lit(batch.number))
        metadata_columns = {
            "partition_id": shiftrightunsigned(partition_hash, 1),
            "arrived_at": _to_utc_ntz(current_timestamp()),
        }
        self._table.append(messages.withColumns(metadata_columns), batch)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_after(self, offsets: DataFrame) -> DataFrame:
        """Read the segments not in ``offsets``. Each is a published batch's immutable folder."""
        names = [
            name
            for name in Location(self.spark, self.path).names()
            if name[0] not in "._"
        ]
        segments = self.spark.createDataFrame(
            pa.table({"segment": pa.array(names, pa.string())})
        )
        new_segments = segments.join(offsets, "segment", "left_anti").collect()
        paths = [f"{self.path}/{name}" for (name,) in new_segments]
        messages = read_folders(self.spark, paths, self._table.schema)
        folder = split_part(decode_uri_path("_metadata.file_path"), lit("/"), lit(-2))
        return messages.withColumn("segment", folder if new_segments else lit(""))

    def stream(self) -> DataFrame:
        Location(self.spark, self.path).make_folder()
        return stream_folder(self.spark, self.path, MESSAGES_SCHEMA)


class KafkaTopic:
    """A topic backed by Kafka. The Spark session requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector, for example ``kafka.group.id``, security
    settings or ``maxOffsetsPerTrigger``. Spark's Kafka sink provides at-least-once delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        start: str = LATEST,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.start = start
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        records = to_kafka_records(messages)
        records.write.format("kafka").options(**self.options, topic=self.name).save()

    def read(self, starting_offsets: str = EARLIEST) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_after(self, offsets: DataFrame) -> DataFrame:
        """Read each partition (segment) after its saved offset, or from the start if it has none."""
        starting_offsets = dict.fromkeys(map(str, self._partitions()), _EARLIEST_OFFSET)
        starting_offsets |= {
            row.segment: row.last_offset + 1 for row in offsets.collect()
        }
        return with_partition_segment(
            self.read(json.dumps({self.name: starting_offsets}))
        )

    def stream(self) -> DataFrame:
        options = {
            **self.options,
            **kafka_start_options(self.start),
            "subscribe": self.name,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _partitions(self) -> list[int]:
        kafka = self.spark._jvm.org.apache.kafka
        consumer_config = {
            k.removeprefix("kafka."): v
            for k, v in self.options.items()
            if k.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            return [info.partition() for info in consumer.partitionsFor(self.name)]


def with_partition_segment(messages: DataFrame) -> DataFrame:
    """Add a ``segment`` column containing the partition ID as a string."""
    return messages.withColumn("segment", col("partition_id").cast("string"))


def kafka_start_options(start: str) -> dict[str, str]:
    """Build the starting offset options for a new query; restarts resume from the checkpoint."""
    if start in (EARLIEST, LATEST):
        return {"startingOffsets": start}
    epoch_ms = int(
        parse_start_time(start).replace(tzinfo=timezone.utc).timestamp() * 1000
    )
    return {
        "startingTimestamp": str(epoch_ms),
        "startingOffsetsByTimestampStrategy": LATEST,
    }


def parse_start_time(start: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime."""
    parsed = datetime.fromisoformat(start)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's ``key`` and ``value`` columns.

    Brokers only preserve order per producer, so one task sends all messages for a given key and
    source partition (such as a file). A hot key's other source partitions go to other tasks.
    """
    repartitioned = messages.repartition("partition_id", "msg_key")
    ordered = repartitioned.sortWithinPartitions("partition_id", "msg_offset")
    return ordered.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        _to_utc_ntz(col("timestamp")).alias("arrived_at"),
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
