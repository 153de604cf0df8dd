"""Click counts and approximate distinct visitor counts per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, hll_sketch_estimate
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import page_clicks
from tallyhouse.sources.replay import replay_table
from tallyhouse.streaming.job import MicroBatchJob


class PageVisitors(MicroBatchJob):
    """Keeps a click count and a bounded-size HyperLogLog sketch per page in Spark's state store.

    Each batch emits the pages that changed, which are then upserted into the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "pid string, clicks bigint, visitors bigint"
        self.pages = SnapshotTable(spark, f"{folder}/pages", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        visitors = hll_sketch_estimate(distinct_sketch("uid")).alias("visitors")
        return (
            page_clicks(stream).groupBy("pid").agg(count("*").alias("clicks"), visitors)
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return super().sink(writer.outputMode("update"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # The state store commits only when a batch is consumed, so consume retried batches too.
        updated_pages = materialize(batch_df)

        def upsert(stored_pages: DataFrame) -> DataFrame:
            return last_per_group(
                stored_pages.unionByName(updated_pages), ["pid"], ["clicks"]
            )

        self.pages.update(upsert, batch)

    def result(self) -> DataFrame:
        return self.pages.read()


def stream_approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's exact click count and approximate distinct visitor count."""
    job = PageVisitors(spark, new_scratch_path(spark, "page-visitors"))
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))
