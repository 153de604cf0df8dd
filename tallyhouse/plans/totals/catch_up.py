"""Merge the click and order topic backlogs into the result table in one batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import totals
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.results import ResultTable
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import CLICK_TOPIC, ORDER_TOPIC, labelled
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.topics import Topic, with_partition_segment

_WRITER_ID = "catch-up"


class _OffsetStore:
    """Tracks the last merged offset of each topic segment in a table alongside the totals.

    Each run writes its offsets under its run number, then commits that number with the totals.
    Offsets and totals thus take effect atomically, and a run that fails in between is overwritten.
    """

    def __init__(self, results: ResultTable):
        schema = "topic string, segment string, last_offset bigint, run bigint"
        path = f"{results.root.path}/positions"
        self._table = SnapshotTable(results.spark, path, schema, col("run"))
        self.last_run = results.last_batches().get(_WRITER_ID, 0)

    def read(self) -> DataFrame:
        return self._table.read([str(self.last_run)]).drop("run")

    def beyond(self, messages: DataFrame) -> DataFrame:
        """Return the messages after the committed offsets."""
        if not self.last_run:
            return messages
        joined = lookup_join(messages, self.read(), ["topic", "segment"])
        return joined.filter("last_offset IS NULL OR msg_offset > last_offset").drop(
            "last_offset"
        )

    def advance(self, new_offsets: DataFrame) -> Batch:
        """Stage the next run's offsets and return the batch that commits them."""
        batch = Batch(_WRITER_ID, self.last_run + 1)
        by_segment = new_offsets.unionByName(self.read()).groupBy("topic", "segment")
        offsets = by_segment.agg(
            F.max("last_offset").alias("last_offset"), lit(batch.number).alias("run")
        )
        stale_partitions = set(self._table.parts()) - {str(self.last_run)}
        self._table.update(lambda _: offsets, parts=stale_partitions)
        return batch


def merge_topics(
    clicks: Topic,
    orders: Topic,
    users: DataFrame,
    table: ResultTable,
    quarantine: Quarantine,
) -> DataFrame:
    """Run ``merge_backlog`` on live topics, reading only messages after the committed offsets."""
    offsets = _OffsetStore(table).read()
    new_clicks = clicks.read_after(offsets.filter(col("topic") == CLICK_TOPIC))
    new_orders = orders.read_after(offsets.filter(col("topic") == ORDER_TOPIC))
    return merge_backlog(labelled(new_clicks, new_orders), users, table, quarantine)


def merge_backlog(
    messages: DataFrame, users: DataFrame, table: ResultTable, quarantine: Quarantine
) -> DataFrame:
    """Add labelled messages to the totals in one pass, and report each key's old and new total.

    The last offset of each ``segment`` (a partition by default) is committed with the totals.
    Later runs skip messages up to that offset, so replays and overlaps are not double-counted.
    Do not run catch-ups concurrently or on messages that a streaming job also counts.
    """
    offset_store = _OffsetStore(table)
    messages = (
        messages if "segment" in messages.columns else with_partition_segment(messages)
    )
    backlog = totals.Tally(offset_store.beyond(messages))
    report = materialize(totals.changes(table.read(), backlog.deltas(users)))
    if not backlog.last_offsets().isEmpty():
        quarantine.keep("messages", backlog.dead_letters())
        table.add(
            report.select("result_key", "delta"),
            offset_store.advance(backlog.last_offsets()),
        )
    return report


def totals_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog of both topics into the stored totals and report the changes."""
    folder = new_scratch_path(spark, "catch-up")
    table = ResultTable(spark, f"{folder}/results")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    table.open(read_table(spark, data_dir, "stored_totals"), quarantine)
    clicks, orders, users = read_tables(
        spark, data_dir, "click_topic", "order_topic", "t_user"
    )
    return merge_backlog(labelled(clicks, orders), users, table, quarantine)
