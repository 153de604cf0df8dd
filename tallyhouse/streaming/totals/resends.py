"""Spend per age, deduplicating orders that the publisher resent.

Identical messages that follow each other within a minute form a run: the first is the order, and
the rest are resends. A late message can merge two runs and turn an order into a resend, so the
totals are updated from the run table's change log rather than from the messages themselves.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import TOTAL_TYPE
from tallyhouse.functions.times import MINUTE
from tallyhouse.scratch import cached, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import placed_orders
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import with_age
from tallyhouse.streaming.job import MicroBatchJob, TableReader, fetch_users_for
from tallyhouse.streaming.state import RunTable, SumTable

_TOTALS_SCHEMA = "age int, order_count bigint, amount decimal(28,2), resends bigint, resent_amount decimal(28,2)"


class DeduplicatedSpend(MicroBatchJob):
    """Aggregates order messages by age, counting resends separately."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: TableReader,
        gap_seconds: int = MINUTE,
    ):
        super().__init__(spark, folder)
        self.users = users
        self.sendings = RunTable(
            spark,
            f"{folder}/sendings",
            keys="uid string, msg_value string",
            event="at timestamp_ntz, age int, amount decimal(19,2)",
            gap=gap_seconds,
        )
        self.totals = SumTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, ["age"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        orders_df = placed_orders(stream_df)
        return orders_df.select(
            "uid", "msg_value", col("arrived_at").alias("at"), "amount"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            self.sendings.absorb(
                with_age(batch_df, fetch_users_for(batch_df, self.users)), batch
            )
        self.totals.add(_to_spend_deltas(self.sendings.last_entries()), batch)

    def result(self) -> DataFrame:
        return self.totals.read().filter(col("order_count") > 0)


def stream_spend_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated spend per age, along with the count and amount of excluded resends."""
    read_users = partial(read_table, spark, data_dir, "t_user")
    job = DeduplicatedSpend(spark, new_scratch_path(spark, "resends"), read_users)
    return job.catch_up(replay_table(spark, data_dir, "order_topic"))


def _to_spend_deltas(run_changes_df: DataFrame) -> DataFrame:
    sign = col("sign")
    resends = sign * (col("events") - 1)
    return run_changes_df.select(
        col("first.age").alias("age"),
        sign.alias("order_count"),
        (sign * col("first.amount")).cast(TOTAL_TYPE).alias("amount"),
        resends.alias("resends"),
        (resends * col("first.amount")).cast(TOTAL_TYPE).alias("resent_amount"),
    )
