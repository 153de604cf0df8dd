"""Sessionize each visitor's clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import SESSION_GAP, visitor_clicks
from tallyhouse.sources.replay import replay_table
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.state import RunTable


class ClickSessions(MicroBatchJob):
    """Maintains open and closed sessions, merging two when a late click bridges their gap."""

    def __init__(self, spark: SparkSession, folder: str, gap: int = SESSION_GAP):
        super().__init__(spark, folder)
        self.sessions = RunTable(
            spark,
            f"{folder}/sessions",
            keys="uid string",
            event="at timestamp_ntz, partition_id bigint, msg_offset bigint, pid string",
            gap=gap,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            visitor_clicks(stream)
            .drop("arrived_at")
            .withColumnRenamed("click_time", "at")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.sessions.absorb(batch_df, batch)

    def result(self) -> DataFrame:
        return self.sessions.current().select(
            "uid",
            col("first.at").alias("session_start"),
            col("last.at").alias("session_end"),
            col("events").alias("clicks"),
            col("first.pid").alias("entry_pid"),
            col("last.pid").alias("exit_pid"),
        )


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click topic and return all sessions, using a 30-minute inactivity gap."""
    job = ClickSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))
