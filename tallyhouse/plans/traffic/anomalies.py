"""Detect spikes and drops in hourly page clicks, such as click floods, replays and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, sort_array, when

from tallyhouse.functions.times import DAY, HOUR, time_bucket_start, span
from tallyhouse.scratch import materialize
from tallyhouse.sources.messages import page_clicks
from tallyhouse.sources.tables import read_table

BASELINE_DAYS = 7


def detect_hourly_anomalies(
    messages: DataFrame, factor: float, margin: int
) -> DataFrame:
    """Return the arrival hours in which a page's ``clicks`` deviate from their ``baseline``.

    The baseline is the median for the same hour over the previous seven days. The ``finding`` is
    ``spike`` if ``clicks > factor * baseline + margin``, and ``drop`` in the reverse case. The
    first and last hours of the data may be incomplete, so no finding is based on them.
    """
    if factor < 1 or margin < 0:
        raise ValueError("the factor must be at least 1, and the margin at least 0")
    hour = time_bucket_start("arrived_at", HOUR).alias("hour_start")
    hourly = materialize(page_clicks(messages).groupBy("pid", hour).count())
    first, last = (
        hourly.select(agg_fn("hour_start")).scalar() for agg_fn in (F.min, F.max)
    )
    stats = _with_baseline(hourly)
    in_range = (stats.hour_start > first + span(BASELINE_DAYS * DAY)) & (
        stats.hour_start < last
    )
    finding = when(stats.clicks > factor * stats.baseline + margin, "spike").when(
        stats.baseline > factor * stats.clicks + margin, "drop"
    )
    return (
        stats.filter(in_range).withColumn("finding", finding).dropna(subset="finding")
    )


def page_traffic_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 2.0, margin: int = 5
) -> DataFrame:
    """Report spikes and drops in each page's hourly clicks relative to the previous week."""
    return detect_hourly_anomalies(
        read_table(spark, data_dir, "click_topic"), factor, margin
    )


def _with_baseline(hourly: DataFrame) -> DataFrame:
    """Compute baselines by exploding each count to the same hour on the next seven days.

    An hour missing from the result has neither clicks nor a baseline, so it cannot be anomalous.
    This avoids a cross join of pages and hours, and cost scales with the hours that have clicks.
    """
    exploded = hourly.withColumn(
        "days_ago", explode(sequence(lit(0), lit(BASELINE_DAYS)))
    )
    target_hour = (col("hour_start") + col("days_ago") * span(DAY)).alias("hour_start")
    current_count, *prior_counts = [
        F.max(when(col("days_ago") == days, col("count")).otherwise(0))
        for days in range(BASELINE_DAYS + 1)
    ]
    median = sort_array(array(prior_counts))[BASELINE_DAYS // 2]
    return exploded.groupBy("pid", target_hour).agg(
        current_count.alias("clicks"), median.alias("baseline")
    )
