"""Count clicks from a configurable starting offset in each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import extract_clicked_page
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import EARLIEST, LATEST, parse_start_time
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.state import SumTable


def resolve_start_offsets(messages: DataFrame, start: str) -> DataFrame:
    """Resolve ``EARLIEST``, ``LATEST`` or an ISO timestamp to each partition's ``start_offset``.

    A timestamp resolves to the first offset that arrived at or after it, or else the end offset.
    """
    end_offset = F.max("msg_offset") + 1
    if start == EARLIEST:
        offset = F.min("msg_offset")
    elif start == LATEST:
        offset = end_offset
    else:
        is_in_range = col("arrived_at") >= timestamp_literal(
            parse_start_time(start).isoformat()
        )
        offset = coalesce(F.min(when(is_in_range, col("msg_offset"))), end_offset)
    return messages.groupBy("partition_id").agg(offset.alias("start_offset"))


class ClicksFromOffset(MicroBatchJob):
    """Counts clicks per page and records each partition's next offset in ``positions``.

    Starting offsets are set once, by ``open``. A restart resumes from the checkpoint, or from the
    recorded offsets if the checkpoint is lost or the source is replaced. Partitions added later
    are read from their earliest offset.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = SumTable(
            spark, f"{folder}/counts", "pid string, clicks bigint", ["pid"]
        )
        schema = "partition_id bigint, start_offset bigint, next_offset bigint"
        self.positions = SnapshotTable(spark, f"{folder}/positions", schema)

    def open(self, messages: DataFrame, start: str = LATEST) -> None:
        """Initialize the starting offsets from the topic's current messages, unless already set."""
        start_offsets = resolve_start_offsets(messages, start)
        self.positions.create(
            start_offsets.withColumn("next_offset", col("start_offset"))
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        offsets = self.positions.read()
        if batch.writer not in self.positions.last_batches():
            offsets = offsets.withColumn("start_offset", col("next_offset"))
        messages = lookup_join(batch_df, offsets.drop("next_offset"), ["partition_id"])
        messages_in_range = messages.filter(
            col("msg_offset") >= coalesce("start_offset", "msg_offset")
        )
        group_cols = ["partition_id", "start_offset"]
        page_counts = messages_in_range.groupBy(
            *group_cols, extract_clicked_page().alias("pid")
        ).agg(
            count("*").alias("clicks"), (F.max("msg_offset") + 1).alias("next_offset")
        )
        page_counts = materialize(page_counts)
        self.counts.add(page_counts.filter(col("pid").isNotNull()), batch)

        all_offsets = offsets.unionByName(page_counts.select(offsets.columns))
        next_offsets = all_offsets.groupBy(group_cols).agg(
            F.max("next_offset").alias("next_offset")
        )
        self.positions.update(lambda _: next_offsets, batch)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_clicks_from_position(
    spark: SparkSession, data_dir: str, start: str = "2024-06-08 00:00:00"
) -> DataFrame:
    """Return clicks per page, counted from each partition's offset at the start time."""
    job = ClicksFromOffset(spark, new_scratch_path(spark, "clicks-from-position"))
    job.open(read_table(spark, data_dir, "click_topic"), start)
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))
