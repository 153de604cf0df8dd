"""Spend per age with user updates, attributing each order to the buyer's age as of arrival time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.functions.text import total
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.sequences import time_buckets, with_running_aggregates
from tallyhouse.scratch import cached, materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import OFFSET_COLUMNS, placed_orders
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import UNKNOWN_AGE, with_age
from tallyhouse.streaming.job import MicroBatchJob, TableReader, fetch_users_for
from tallyhouse.streaming.state import SumTable


def with_updated_age(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join orders to user updates to get ``updated_age``, null before the first update."""
    age = coalesce(when(~col("is_deleted"), col("age")), lit(UNKNOWN_AGE))
    changes_df = prefilter_by_keys(updates, orders, ["uid"]).select(
        "uid",
        col("changed_at").alias("at"),
        lit(False).alias("is_order"),
        struct("changed_at", "update_id", age.alias("age")).alias("change"),
    )
    timeline_df = orders.select(
        "uid",
        col("arrived_at").alias("at"),
        lit(True).alias("is_order"),
        *OFFSET_COLUMNS,
        "amount",
    ).unionByName(changes_df, allowMissingColumns=True)
    sort_cols = ["at", "is_order", *OFFSET_COLUMNS]
    latest_change = (F.max, col("change"))
    as_of_df = with_running_aggregates(
        timeline_df, ["uid"], sort_cols, time_buckets(sort_cols), change=latest_change
    )
    return as_of_df.filter("is_order").select(
        "uid", "amount", col("change.age").alias("updated_age")
    )


class SpendByChangingAge(MicroBatchJob):
    """Aggregates order messages by the age in the change log, falling back to the user table.

    Using arrival time rather than processing time means a rebuild produces the same totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, users: TableReader, updates: TableReader
    ):
        super().__init__(spark, folder)
        self.users = users
        self.updates = updates
        schema = "age int, order_count bigint, amount decimal(28,2)"
        self.totals = SumTable(spark, f"{folder}/totals", schema, ["age"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return placed_orders(stream_df).select(
            "uid", "arrived_at", *OFFSET_COLUMNS, "amount"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        unchanged_uid = when(col("updated_age").isNull(), col("uid")).alias("uid")
        with cached(batch_df):
            grouped_orders = with_updated_age(batch_df, self.updates()).groupBy(
                "updated_age", unchanged_uid
            )
            sums_df = materialize(
                grouped_orders.agg(
                    count("*").alias("order_count"), total("amount").alias("amount")
                )
            )
        enriched_df = with_age(
            sums_df, fetch_users_for(sums_df, self.users), summed=True
        )
        self.totals.add(
            enriched_df.withColumn("age", coalesce("updated_age", "age")), batch
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_spend_by_changing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spend per age, applying each user update only to orders from that time onward."""
    job = SpendByChangingAge(
        spark,
        new_scratch_path(spark, "changing-ages"),
        users=partial(read_table, spark, data_dir, "t_user"),
        updates=partial(read_table, spark, data_dir, "user_updates"),
    )
    return job.catch_up(replay_table(spark, data_dir, "order_topic"))
