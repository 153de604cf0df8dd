"""Join the click and order streams to count each buyer's clicks shortly before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, to_date, zeroifnull

from tallyhouse.functions.times import DAY, MINUTE
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.look_back import tick, with_recent_clicks
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import ChangeLog
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import labelled, build_event_timeline
from tallyhouse.sources.replay import replay_table
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.state import get_padded_time_range, filter_by_batch_keys

_CLICKS_SCHEMA = "uid string, at timestamp_ntz"
_MATCHED_ORDERS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, uid string, amount decimal(28,2), clicks bigint, "
    "last_click timestamp_ntz, at timestamp_ntz"
)


class ClicksBeforeOrder(MicroBatchJob):
    """Joins topic-labelled click and order messages, regardless of which topic lags.

    New orders are joined to all clicks so far, and stored orders only to new clicks, so each
    click-order pair is counted exactly once. Reads are limited to the lookback window (``reach``),
    and only orders that match a new click are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, reach: int = 30 * MINUTE):
        if reach > DAY:
            raise ValueError("orders look back a day at most")
        super().__init__(spark, folder)
        self.reach = reach
        event_date = to_date("at")
        self.clicks = SnapshotTable(
            spark, f"{folder}/clicks", _CLICKS_SCHEMA, event_date, timed_by="at"
        )
        self.orders = ChangeLog(
            spark, f"{folder}/orders", _MATCHED_ORDERS_SCHEMA, event_date, timed_by="at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_event_timeline(stream).drop("pid")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        events = materialize(batch_df)
        new_orders = events.filter("is_order")
        new_clicks = events.filter(~col("is_order")).select("uid", "at")
        self.clicks.append(new_clicks, batch)
        clicks_in_range = self.clicks.read_since(
            *get_padded_time_range(new_orders, "at", before=self.reach)
        )
        clicks_for_new = prefilter_by_keys(clicks_in_range, new_orders, ["uid"])

        orders_in_range = self.orders.read_since(
            *get_padded_time_range(new_clicks, "at", after=self.reach)
        )
        stored_orders = materialize(
            self.orders.current(
                filter_by_batch_keys(orders_in_range, new_clicks, ["uid"])
            )
        )
        clicks_for_stored = prefilter_by_keys(new_clicks, stored_orders, ["uid"])
        matched_orders = self._matched(
            _union_with_new_order_flag(new_orders, stored_orders),
            _union_with_new_order_flag(clicks_for_new, clicks_for_stored),
        )
        self.orders.replace(stored_orders, matched_orders, batch)

    def result(self) -> DataFrame:
        return self.orders.current().drop("at")

    def _matched(self, orders: DataFrame, clicks: DataFrame) -> DataFrame:
        join_keys = ["uid", "is_new_order"]
        orders = orders.withColumn("tick", tick("at"))
        order_times = orders.select(*join_keys, "tick").dropna().distinct()
        clicks = clicks.select(
            *join_keys, col("at").alias("click_time"), lit(None).alias("pid")
        )
        click_stats = with_recent_clicks(
            order_times, clicks, join_keys, self.reach, slot=12 * self.reach
        )
        return lookup_join(orders, click_stats, [*join_keys, "tick"]).withColumns(
            {
                "clicks": zeroifnull("clicks") + zeroifnull("recent_clicks"),
                "last_click": greatest("earlier_click", "last_click"),
            }
        )


def stream_clicks_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its buyer's click count and last click in the prior 30 minutes."""
    clicks = replay_table(spark, data_dir, "click_topic")
    orders = replay_table(spark, data_dir, "order_topic")
    job = ClicksBeforeOrder(spark, new_scratch_path(spark, "clicks-before-order"))
    return job.catch_up(labelled(clicks, orders))


def _union_with_new_order_flag(
    new_order_rows: DataFrame, stored_order_rows: DataFrame
) -> DataFrame:
    stored_df = stored_order_rows.withColumnRenamed("last_click", "earlier_click")
    return stored_df.withColumn("is_new_order", lit(False)).unionByName(
        new_order_rows.withColumn("is_new_order", lit(True)), allowMissingColumns=True
    )
