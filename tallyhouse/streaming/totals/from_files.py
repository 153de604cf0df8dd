"""End-to-end pipeline: publish files as they land and update the totals from their messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.results import ResultStore, ResultTable
from tallyhouse.sources.messages import CLICK_TOPIC, ORDER_TOPIC, labelled
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.streaming.job import BATCH_INTERVAL, TableReader
from tallyhouse.streaming.landing.delivery import FilePublisher
from tallyhouse.streaming.totals.result_table import RunningTotals


class FilesToTotals:
    """A publisher and a consumer, each with its own checkpoint, connected by two topics.

    ``topics`` is a (click topic, order topic) pair. By default, both are stored under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ResultStore,
        users: TableReader,
        topics: Sequence[Topic] | None = None,
    ):
        default_topics = (
            FolderTopic(spark, f"{folder}/topics/{name}")
            for name in (CLICK_TOPIC, ORDER_TOPIC)
        )
        self.clicks, self.orders = topics or default_topics
        self.publisher = FilePublisher(
            spark, f"{folder}/publisher", self.clicks, self.orders
        )
        self.consumer = RunningTotals(spark, f"{folder}/consumer", store, users)

    def start(
        self, lines_df: DataFrame, interval: str = BATCH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the publisher and consumer as concurrent streaming queries."""
        return [
            self.publisher.start(lines_df, interval),
            self.consumer.start(self._messages(), interval),
        ]

    def catch_up(self, lines_df: DataFrame) -> DataFrame:
        """Publish all files that have landed, consume all messages, and return the totals."""
        self.publisher.catch_up(lines_df)
        return self.consumer.catch_up(self._messages())

    def _messages(self) -> DataFrame:
        return labelled(self.clicks.stream(), self.orders.stream())


def stream_files_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from scratch by publishing the files and consuming their messages."""
    folder = new_scratch_path(spark, "files-to-totals")
    read_users = partial(read_table, spark, data_dir, "t_user")
    pipeline = FilesToTotals(
        spark, folder, ResultTable(spark, f"{folder}/results"), read_users
    )
    click_lines_df = replay_table(spark, data_dir, "click_lines")
    order_lines_df = replay_table(spark, data_dir, "order_lines")
    return pipeline.catch_up(labelled(click_lines_df, order_lines_df))
