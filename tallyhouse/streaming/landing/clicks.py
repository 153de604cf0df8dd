"""Ingest click files into a typed table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyhouse.functions.text import real_time
from tallyhouse.scratch import cached, new_scratch_path
from tallyhouse.sinks.folders import AppendTable, Batch
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.feeds import CLICK_FEED, REJECTED_LINES_SCHEMA
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.text_files import number_lines
from tallyhouse.streaming.job import MicroBatchJob

TYPED_CLICKS_SCHEMA = (
    "file_name string, line_no bigint, uid string, click_time timestamp_ntz, pid string, "
    "click_date date"
)


class ClickIngest(MicroBatchJob):
    """Stores parsed clicks partitioned by event date. Invalid timestamps become null.

    ``clicks.read([day])`` lists only that partition's files. A small batch adds one file to each
    partition it touches, and small files are compacted per partition as they accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clicks = SnapshotTable(
            spark, f"{folder}/clicks", TYPED_CLICKS_SCHEMA, col("click_date")
        )
        self.rejected = AppendTable(
            spark, f"{folder}/quarantine/lines", REJECTED_LINES_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            lines = number_lines(batch_df)
            self.rejected.append(CLICK_FEED.rejected(lines), batch)
            clicks = CLICK_FEED.records(lines).withColumn(
                "click_time", real_time("click_time")
            )
            self.clicks.append(
                clicks.withColumn("click_date", to_date("click_time")), batch
            )

    def result(self) -> DataFrame:
        return self.clicks.read().drop("click_date")


def stream_ingest_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all click files and return the typed, date-partitioned click table."""
    job = ClickIngest(spark, new_scratch_path(spark, "clicks"))
    return job.catch_up(replay_table(spark, data_dir, "click_lines"))
