"""Maintain the user table from a CDC stream of inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import UpsertLog
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import (
    USER_DETAIL_COLUMNS,
    USER_UPDATES_SCHEMA,
    read_table,
)
from tallyhouse.sources.warehouse import UPDATE_SORT_COLUMNS, to_initial_updates
from tallyhouse.streaming.job import MicroBatchJob


class UserUpsert(MicroBatchJob):
    """Keeps each uid's latest update by ``changed_at`` and ``update_id``, in any delivery order.

    Deletes are retained as tombstones, hidden from ``result``, so a late-arriving older update
    cannot restore the user. Each batch appends its latest update per uid without reading the table.
    Other jobs can use ``result`` as their user reader.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.users = UpsertLog(
            spark, f"{folder}/users", USER_UPDATES_SCHEMA, ["uid"], UPDATE_SORT_COLUMNS
        )

    def open(self, users: DataFrame) -> None:
        """Initialize the table with one row per uid from ``users``, unless it already exists."""
        self.users.create(to_initial_updates(users))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.users.append(self.users.compacted(batch_df), batch)

    def result(self) -> DataFrame:
        active_users = self.users.current().filter(~col("is_deleted"))
        return active_users.select("uid", *USER_DETAIL_COLUMNS, "update_id")


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all user updates and return the resulting user table."""
    job = UserUpsert(spark, new_scratch_path(spark, "user-upsert"))
    job.open(read_table(spark, data_dir, "t_user"))
    return job.catch_up(replay_table(spark, data_dir, "user_updates"))
