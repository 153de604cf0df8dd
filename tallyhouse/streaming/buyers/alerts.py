"""Alert once per user, on the first streamed order that takes their spend over their limit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from tallyhouse.functions.text import money, total
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sequences import time_buckets, with_running_aggregates
from tallyhouse.scratch import cached, materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import ChangeLog
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import OFFSET_COLUMNS, placed_orders
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.job import MicroBatchJob, TableReader
from tallyhouse.streaming.state import SumLog, read_rows_since

_LEDGER_SCHEMA = (
    "uid string, arrived_at timestamp_ntz, partition_id bigint, msg_offset bigint, "
    "amount decimal(19,2)"
)
_BALANCES_SCHEMA = "uid string, order_count bigint, amount decimal(28,2)"
_ALERTS_SCHEMA = (
    "uid string, user_limit decimal(18,2), alerted_at timestamp_ntz, order_count bigint, "
    "running_amount decimal(28,2)"
)


class LimitAlerts(MicroBatchJob):
    """Tracks each user's cumulative spend in arrival order, even if batches overlap in time.

    Each batch derives the balances before its earliest order and replays the ledger from there.
    For an in-order stream, this reads little more than the batch itself. Alerts raised before
    that point are final, regardless of later refunds. Orders are sorted only for users who could
    have exceeded their limit since then.
    """

    def __init__(self, spark: SparkSession, folder: str, users: TableReader):
        super().__init__(spark, folder)
        self.users = users
        self.ledger = SnapshotTable(
            spark,
            f"{folder}/ledger",
            _LEDGER_SCHEMA,
            to_date("arrived_at"),
            timed_by="arrived_at",
        )
        self.balances = SumLog(spark, f"{folder}/balances", _BALANCES_SCHEMA, ["uid"])
        self.alerts = ChangeLog(
            spark,
            f"{folder}/alerts",
            _ALERTS_SCHEMA,
            to_date("alerted_at"),
            timed_by="alerted_at",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = placed_orders(stream.filter(col("msg_key").isNotNull()))
        return orders.select(self.ledger.schema.names)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            since = batch_df.agg(F.min("arrived_at").cast("string")).first()[0]
            if since is None:
                return
            self.ledger.append(batch_df, batch)
            self.balances.add(batch_df.withColumn("order_count", lit(1)), batch)
        recent_orders = materialize(read_rows_since(self.ledger, since))
        is_final = col("alerted_at") < timestamp_literal(since)
        final_alerts = self.alerts.current(
            prefilter_by_keys(
                self.alerts.read().filter(is_final), recent_orders, ["uid"]
            )
        )
        at_risk_users = materialize(
            self._at_risk(recent_orders).join(final_alerts, "uid", "left_anti")
        )
        new_alerts = _find_first_limit_breaches(
            lookup_join(recent_orders, at_risk_users, ["uid"], "inner")
        )
        alerts_to_replace = self.alerts.current(read_rows_since(self.alerts, since))
        self.alerts.replace(alerts_to_replace, new_alerts, batch)

    def result(self) -> DataFrame:
        return self.alerts.current()

    def _at_risk(self, recent_orders: DataFrame) -> DataFrame:
        """Return the opening balances of users who exceed their limit, ignoring recent refunds."""
        users = prefilter_by_keys(
            self.users().select("uid", "user_limit"), recent_orders, ["uid"]
        )
        limits = users.groupBy("uid").agg(
            F.min(money("user_limit")).alias("user_limit")
        )
        recent_totals = recent_orders.groupBy("uid").agg(
            count("*").alias("recent_count"),
            total("amount").alias("recent_amount"),
            total(when(col("amount") < 0, -col("amount"))).alias("refunded"),
        )
        user_totals = recent_totals.join(limits, "uid").join(
            self.balances.sums_for(recent_orders), "uid"
        )
        return user_totals.filter(
            col("amount") + col("refunded") > col("user_limit")
        ).select(
            "uid",
            "user_limit",
            (col("order_count") - col("recent_count")).alias("earlier_count"),
            (col("amount") - col("recent_amount")).alias("earlier_amount"),
        )


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order topic and return alerts for users who exceeded their spending limit."""
    read_users = partial(read_table, spark, data_dir, "t_user")
    job = LimitAlerts(spark, new_scratch_path(spark, "limit-alerts"), read_users)
    return job.catch_up(replay_table(spark, data_dir, "order_topic"))


def _find_first_limit_breaches(orders: DataFrame) -> DataFrame:
    """Return the first order that takes each user's running total over their limit."""
    sort_cols = ["arrived_at", *OFFSET_COLUMNS]
    aggregates = {"count": (F.sum, lit(1)), "spent": (F.sum, col("amount"))}
    running_totals = with_running_aggregates(
        orders, ["uid"], sort_cols, time_buckets(sort_cols), **aggregates
    ).select(
        "uid",
        "user_limit",
        col("arrived_at").alias("alerted_at"),
        (col("earlier_count") + col("count")).alias("order_count"),
        (col("earlier_amount") + col("spent")).alias("running_amount"),
    )
    breaches = running_totals.filter(col("running_amount") > col("user_limit"))
    return first_per_group(breaches, ["uid"], ["order_count"])
