"""Recompute the streaming totals from files and historical data for backfills and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.text import total
from tallyhouse.sources.feeds import CLICK_FEED
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import parse_order_amounts, with_age


def count_clicks_by_page(click_lines: DataFrame) -> DataFrame:
    """Count click lines per page, ignoring those without a page id."""
    clicks = CLICK_FEED.records(click_lines).filter(col("pid") != "")
    return clicks.groupBy("pid").agg(count("*").alias("clicks"))


def compute_buyer_totals(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and net ``amount`` per uid; null uids are grouped into one row."""
    by_buyer = parse_order_amounts(orders).groupBy("uid")
    return by_buyer.agg(
        count("*").alias("order_count"), total("amount").alias("amount")
    )


def compute_buyer_spend(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each buyer's totals and add the age used for reporting."""
    buyers = with_age(compute_buyer_totals(orders), users, summed=True)
    return buyers.select("uid", "age", "is_known", "order_count", "amount")


def compute_spend_by_age(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute totals per age, breaking out the amount from buyers missing from the user table."""
    by_age = compute_buyer_spend(orders, users).groupBy("age")
    return by_age.agg(
        F.sum("order_count").alias("order_count"),
        count("uid").alias("buyers"),
        total("amount").alias("amount"),
        total(when(~col("is_known"), col("amount"))).alias("unmatched_amount"),
    )


def click_count_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks per page, counted directly from the click files."""
    return count_clicks_by_page(read_table(spark, data_dir, "click_lines"))


def spend_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's net spend and the age it is attributed to."""
    return compute_buyer_spend(*read_tables(spark, data_dir, "t_order", "t_user"))


def spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time net spend per buyer age and the amount with no matching user."""
    return compute_spend_by_age(*read_tables(spark, data_dir, "t_order", "t_user"))
