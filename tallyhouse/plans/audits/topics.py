"""Topic audits for offset gaps, out-of-order messages, late arrivals and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    to_date,
    when,
)

from tallyhouse.functions.text import real_time
from tallyhouse.functions.times import DAY, HOUR, MINUTE, span
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.operators.sequences import number_bucket, with_previous
from tallyhouse.scratch import materialize
from tallyhouse.sources.messages import extract_clicked_page, labelled
from tallyhouse.sources.tables import read_table, read_tables

DELAY_THRESHOLDS = {"10s": 10, "1m": MINUTE, "10m": 10 * MINUTE, "1h": HOUR, "1d": DAY}


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Count messages, offset gaps and out-of-order timestamps per topic partition."""
    partition_cols = ["topic", "partition_id"]
    lag_cols = ["msg_offset", "arrived_at"]
    lagged = with_previous(
        messages.select(*partition_cols, *lag_cols),
        partition_cols,
        order=["msg_offset"],
        cuts=[number_bucket("msg_offset")],
        values=lag_cols,
    )
    gap_size = coalesce(col("msg_offset") - col("previous_msg_offset") - 1, lit(0))
    return lagged.groupBy(partition_cols).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        count_if(col("arrived_at") < col("previous_arrived_at")).alias(
            "time_reversals"
        ),
    )


def compute_click_delays(messages: DataFrame) -> DataFrame:
    """Count valid clicks per arrival date, and how many exceed each delay threshold.

    Each late count is what a consumer would drop if that threshold were its allowed lateness.
    """
    click_time = real_time(substring_index("msg_value", ",", 1))
    clicks = with_parsed(
        messages.filter(extract_clicked_page().isNotNull()), click_time=click_time
    )
    delay = col("arrived_at") - col("click_time")
    late_counts = [
        count_if(delay > span(seconds)).alias(f"late_{name}")
        for name, seconds in DELAY_THRESHOLDS.items()
    ]
    return clicks.groupBy(to_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("clicks"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < span(0)).alias("ahead_of_time"),
        *late_counts,
    )


def find_heavy_hitters(messages: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for keys that make up at least ``min_share`` of all keyed messages.

    A fixed-size frequent-items sketch finds every key that could qualify, so only those candidates
    are counted individually and the remaining keys are never shuffled.
    """
    keys = messages.select(col("msg_key").alias("uid")).filter(col("uid").isNotNull())
    candidates = keys.freqItems(["uid"], min_share).first()[0]
    candidate_key = when(col("uid").isin(candidates), col("uid")).alias("uid")
    counts = materialize(keys.groupBy(candidate_key).agg(count("*").alias("messages")))
    total_count = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.dropna().filter(col("messages") >= math.ceil(min_share * total_count))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order messages and skew for each topic partition."""
    return compute_partition_health(
        labelled(*read_tables(spark, data_dir, "click_topic", "order_topic"))
    )


def click_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click arrival delays by day, to show when hourly counts can be considered complete."""
    return compute_click_delays(read_table(spark, data_dir, "click_topic"))


def approx_heavy_clickers(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find hot keys in the click topic, such as shared accounts and bots."""
    return find_heavy_hitters(read_table(spark, data_dir, "click_topic"), min_share)
