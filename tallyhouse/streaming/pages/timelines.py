"""Clicks per page over time: running totals, hourly counts and trending pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, to_date

from tallyhouse.functions.times import HOUR, MINUTE, time_bucket_start, span
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import ChangeLog
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import page_clicks, parse_timestamped_clicks
from tallyhouse.sources.replay import replay_table
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.state import (
    SumLog,
    SumTable,
    read_rows_since,
    filter_by_batch_keys,
)


class ClickHistory(MicroBatchJob):
    """Records each page's click count and running total per arrival-time interval.

    A batch recomputes only the pages it contains, working backwards from their totals to its
    earliest interval, and writes only changed intervals. Each page and day is recomputed separately
    from the page's end-of-day total, so no task holds a page's full history.
    """

    def __init__(self, spark: SparkSession, folder: str, interval_seconds: int = 10):
        super().__init__(spark, folder)
        self.interval_seconds = interval_seconds
        self.totals = SumLog(
            spark, f"{folder}/totals", "pid string, clicks bigint", ["pid"]
        )
        self.log = ChangeLog(
            spark,
            f"{folder}/log",
            "pid string, interval_start timestamp_ntz, clicks bigint, running_clicks bigint",
            part_by=to_date("interval_start"),
            timed_by="interval_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        interval_start = time_bucket_start("arrived_at", self.interval_seconds).alias(
            "interval_start"
        )
        return page_clicks(stream).select("pid", interval_start)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_counts = materialize(
            batch_df.groupBy("pid", "interval_start").agg(_clicks())
        )
        since, num_new_rows = new_counts.agg(
            F.min("interval_start").cast("string"), count("*")
        ).first()
        if since is None:
            return
        # Materialize for accurate size statistics, so the log can be filtered without a shuffle.
        page_counts = materialize(_sum_clicks(new_counts, "pid"))
        self.totals.add(page_counts, batch)
        recent_log = read_rows_since(self.log, since)
        stored_counts = materialize(
            self.log.current(filter_by_batch_keys(recent_log, page_counts, ["pid"]))
        )
        self.log.replace(
            stored_counts,
            self._recounted(stored_counts, new_counts, page_counts),
            batch,
            growth=num_new_rows,
        )

    def result(self) -> DataFrame:
        return self.log.current()

    def _recounted(
        self, stored_counts: DataFrame, new_counts: DataFrame, page_counts: DataFrame
    ) -> DataFrame:
        page_day_keys = ["pid", "day"]
        counts = (
            stored_counts.drop("running_clicks")
            .unionByName(new_counts)
            .withColumn("day", to_date("interval_start"))
        )
        totals = self.totals.sums_for(page_counts).withColumnRenamed("clicks", "total")
        daily_counts = _sum_clicks(counts, *page_day_keys).join(totals, "pid")
        end_of_day_totals = materialize(
            daily_counts.select(
                *page_day_keys, _derive_running_total("day", "pid").alias("total")
            )
        )
        repartitioned = repartition_by_row_count(
            lookup_join(counts, end_of_day_totals, page_day_keys),
            page_day_keys,
            counts.count(),
        )
        interval_counts = _sum_clicks(
            repartitioned, *page_day_keys, "total", "interval_start"
        )
        return interval_counts.withColumn(
            "running_clicks", _derive_running_total("interval_start", *page_day_keys)
        )


class HourlyClicks(MicroBatchJob):
    """Counts clicks per page and event-time hour, updating any past hour as late data arrives.

    A click is late if it arrives more than ``grace`` seconds after its hour has ended.
    """

    def __init__(self, spark: SparkSession, folder: str, grace: int = 10 * MINUTE):
        super().__init__(spark, folder)
        self.grace = grace
        self.hours = SumTable(
            spark,
            f"{folder}/hours",
            "pid string, hour_start timestamp_ntz, clicks bigint, late_clicks bigint",
            ["pid", "hour_start"],
            part_by=to_date("hour_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        clicks = parse_timestamped_clicks(stream).withColumn(
            "hour_start", time_bucket_start("click_time", HOUR)
        )
        is_late = col("arrived_at") > col("hour_start") + span(HOUR + self.grace)
        return clicks.select("pid", "hour_start", is_late.alias("is_late"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        late_clicks = count_if("is_late").alias("late_clicks")
        hourly_counts = batch_df.groupBy("pid", "hour_start").agg(
            _clicks(), late_clicks
        )
        self.hours.add(materialize(hourly_counts), batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingPages(MicroBatchJob):
    """Ranks the most clicked pages in sliding windows of arrival time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 5,
        length: int = HOUR,
        slide: int = 15 * MINUTE,
    ):
        if length % slide:
            raise ValueError("a window's length must be a multiple of its slide")
        super().__init__(spark, folder)
        self.places = top_n
        self.length = length
        self.slide = slide
        window_date = to_date("window_start")
        counts_schema = "window_start timestamp_ntz, pid string, clicks bigint"
        self.counts = SumTable(
            spark,
            f"{folder}/counts",
            counts_schema,
            ["window_start", "pid"],
            window_date,
        )
        ranking_schema = (
            "window_start timestamp_ntz, place int, pid string, clicks bigint"
        )
        self.ranking = SnapshotTable(
            spark, f"{folder}/ranking", ranking_schema, window_date
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return page_clicks(stream).select(
            "pid", time_bucket_start("arrived_at", self.slide).alias("slot")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate per slide interval so overlapping windows replicate counts, not raw clicks.
        slide_counts = materialize(batch_df.groupBy("pid", "slot").agg(_clicks()))
        window = F.window("slot", f"{self.length} seconds", f"{self.slide} seconds")
        updated_dates = self.counts.add(
            slide_counts.withColumn("window_start", window.start), batch
        )
        top_pages = top_per_group(
            self.counts.read(updated_dates),
            ["window_start"],
            [desc("clicks"), "pid"],
            self.places,
        )
        self.ranking.update(lambda _: top_pages, batch, parts=updated_dates)

    def result(self) -> DataFrame:
        return self.ranking.read()


def stream_click_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's click count and running total per 10-second interval."""
    job = ClickHistory(spark, new_scratch_path(spark, "click-history"))
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))


def stream_hourly_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per page and event-time hour, including late clicks."""
    job = HourlyClicks(spark, new_scratch_path(spark, "hourly-clicks"))
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages by clicks for each one-hour window, sliding every 15 minutes."""
    job = TrendingPages(spark, new_scratch_path(spark, "trending-pages"))
    return job.catch_up(replay_table(spark, data_dir, "click_topic"))


def _clicks() -> Column:
    return count("*").alias("clicks")


def _sum_clicks(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("clicks").alias("clicks"))


def _derive_running_total(time_col: str, *keys: str) -> Column:
    """Compute the running total per key by subtracting later rows' clicks from ``total``."""
    desc_window = Window.partitionBy(*keys).orderBy(desc(time_col))
    return col("total") - (F.sum("clicks").over(desc_window) - col("clicks"))
