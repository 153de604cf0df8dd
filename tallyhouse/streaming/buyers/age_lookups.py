"""Audit how much streamed spend is affected by missing users, missing ages or conflicting ages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, to_date, when

from tallyhouse.functions.text import total
from tallyhouse.functions.times import HOUR, time_bucket_start
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import placed_orders
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.job import MicroBatchJob, TableReader, fetch_users_for
from tallyhouse.streaming.state import SumLog

AGE_LOOKUPS_SCHEMA = "hour_start timestamp_ntz, outcome string, uid string, order_count bigint, amount decimal(28,2)"


class AgeLookupAudit(MicroBatchJob):
    """Looks up buyers in the current user data on each batch and logs order totals by outcome.

    The log includes uids, so it also identifies the user records that need fixing. Batches append
    to the log without reading it. A user source error fails the batch before anything is logged.
    """

    def __init__(self, spark: SparkSession, folder: str, users: TableReader):
        super().__init__(spark, folder)
        self.users = users
        keys = ["hour_start", "outcome", "uid"]
        self.log = SumLog(
            spark, f"{folder}/log", AGE_LOOKUPS_SCHEMA, keys, to_date("hour_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_start = time_bucket_start("arrived_at", HOUR).alias("hour_start")
        return placed_orders(stream).select(hour_start, "uid", "amount")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.log.includes(batch):
            return
        aggregations = [
            count("*").alias("order_count"),
            total("amount").alias("amount"),
        ]
        buyer_totals = materialize(
            batch_df.groupBy("hour_start", "uid").agg(*aggregations)
        )
        self.log.append(
            with_lookup_outcome(
                buyer_totals, fetch_users_for(buyer_totals, self.users)
            ),
            batch,
        )

    def result(self) -> DataFrame:
        grouped = self.log.read().groupBy("hour_start", "outcome")
        return grouped.agg(
            F.sum("order_count").alias("order_count"),
            count_distinct("uid").alias("buyers"),
            total("amount").alias("amount"),
        )


def with_lookup_outcome(buyer_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Add the age lookup ``outcome``. Expects input pre-aggregated to a few rows per uid."""
    candidate_users = prefilter_by_keys(
        users.select("uid", "age"), buyer_totals, ["uid"]
    )
    outcomes = candidate_users.groupBy("uid").agg(
        when(count("age") == 0, "no_age")
        .when(F.min("age") < F.max("age"), "ambiguous")
        .otherwise("found")
        .alias("outcome")
    )
    unmatched_outcome = when(col("uid").isNull(), "no_key").otherwise("no_user")
    return buyer_totals.join(outcomes, "uid", "left").withColumn(
        "outcome", coalesce("outcome", unmatched_outcome)
    )


def stream_age_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders and return order count, buyer count and spend per hour and lookup outcome."""
    read_users = partial(read_table, spark, data_dir, "t_user")
    job = AgeLookupAudit(spark, new_scratch_path(spark, "age-lookups"), read_users)
    return job.catch_up(replay_table(spark, data_dir, "order_topic"))
