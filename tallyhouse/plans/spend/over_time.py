"""Spend over time by category, buyer and activation cohort.

Orders are pre-aggregated by day or month before any window or join, so each group's size is
bounded by the number of days or months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    lag,
    month,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.text import TOTAL_TYPE, real_date, total
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import parse_order_dates, parse_order_amounts


def aggregate_by_category_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders by category and calendar month, with the month-over-month spend change."""
    valid_orders = parse_order_amounts(
        parse_order_dates(orders.filter(col("cate_id").isNotNull()))
    )
    monthly = valid_orders.groupBy(
        "cate_id", trunc("buy_date", "month").alias("month_start")
    ).agg(
        count("*").alias("order_count"),
        count_distinct("uid").alias("buyers"),
        total("discount").alias("discount"),
        total("amount").alias("amount"),
    )
    window = Window.partitionBy("cate_id").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    change = when(is_consecutive, col("amount") - lag("amount").over(window))
    return monthly.withColumn("amount_change", change.cast(TOTAL_TYPE))


def aggregate_by_buyer_day(orders: DataFrame) -> DataFrame:
    """Compute daily, running and 30-day spend and days since last order per buyer and order day."""
    valid_orders = parse_order_amounts(
        parse_order_dates(orders.filter(col("uid").isNotNull()))
    )
    daily = valid_orders.groupBy("uid", "buy_date").agg(total("amount").alias("amount"))
    window = Window.partitionBy("uid").orderBy("day")
    return daily.withColumn("day", unix_date("buy_date")).select(
        "uid",
        "buy_date",
        "amount",
        F.sum("amount").over(window).cast(TOTAL_TYPE).alias("running_amount"),
        F.sum("amount")
        .over(window.rangeBetween(-29, 0))
        .cast(TOTAL_TYPE)
        .alias("amount_30d"),
        (col("day") - lag("day").over(window)).alias("days_since_previous"),
    )


def compute_cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that orders N months after activation."""
    cohort_month = trunc(F.min(real_date("active_date")), "month").alias("cohort_month")
    user_cohorts = users.groupBy("uid").agg(cohort_month).dropna()
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )

    active_months = (
        parse_order_dates(orders)
        .select("uid", trunc("buy_date", "month").alias("month"))
        .distinct()
    )
    years = year("month") - year("cohort_month")
    months_since = (years * 12 + month("month") - month("cohort_month")).alias(
        "months_since"
    )
    buyer_counts = (
        active_months.join(user_cohorts, "uid")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("buyers"))
    )
    retention = (col("buyers") / col("cohort_users")).alias("retention")
    return buyer_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "buyers", retention
    )


def category_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's orders, buyers, discounts and net spend by month."""
    return aggregate_by_category_month(read_table(spark, data_dir, "t_order"))


def buyer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's daily spend, running spend and days between purchases."""
    return aggregate_by_buyer_day(read_table(spark, data_dir, "t_order"))


def activation_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly purchase retention for each activation cohort."""
    return compute_cohort_retention(*read_tables(spark, data_dir, "t_user", "t_order"))
