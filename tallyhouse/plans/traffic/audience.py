"""Audience metrics: daily page traffic, page affinity by age, active users and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.sketches import distinct_sketch, sketch_estimate
from tallyhouse.functions.text import total
from tallyhouse.operators.distinct import distinct_subtotals, sets_by_sorting
from tallyhouse.operators.sizing import choose_task_count
from tallyhouse.operators.skew import build_hot_key_condition
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.messages import visitor_clicks
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import (
    UNKNOWN_AGE,
    parse_order_amounts,
    build_age_lookup,
    with_age,
)

ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)


def aggregate_by_page_day(clicks: DataFrame) -> DataFrame:
    """Count clicks, unique visitors and first-time visitors per page and event date."""
    daily_user_clicks = clicks.groupBy(
        "pid", "uid", to_date("click_time").alias("click_date")
    ).count()
    first_date = F.min("click_date").over(Window.partitionBy("pid", "uid"))
    flagged = daily_user_clicks.withColumn("is_first", col("click_date") == first_date)
    return flagged.groupBy("pid", "click_date").agg(
        F.sum("count").alias("clicks"),
        count("*").alias("visitors"),
        count_if("is_first").alias("new_visitors"),
    )


def compute_page_age_affinity(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate clicks by page and age; ``affinity`` above 1 means the age is overrepresented."""
    user_page_clicks = with_age(
        clicks.groupBy("uid", "pid").count(), users, summed=True
    )
    page_age_counts = materialize(
        user_page_clicks.groupBy("pid", "age").agg(
            F.sum("count").alias("clicks"), count("*").alias("visitors")
        )
    )
    total_clicks = page_age_counts.agg(F.sum("clicks")).first()[0] or 1
    age_shares = page_age_counts.groupBy("age").agg(
        (F.sum("clicks") / total_clicks).alias("age_share")
    )
    page_share = col("clicks") / F.sum("clicks").over(Window.partitionBy("pid"))
    shares = page_age_counts.withColumn("page_share", page_share).join(
        age_shares, "age"
    )
    affinity = (col("page_share") / col("age_share")).alias("affinity")
    return shares.select("pid", "age", "clicks", "visitors", "page_share", affinity)


def estimate_active_users(clicks: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with clicks.

    Clicks are scanned once to build daily sketches, which are then merged for the longer windows.
    """
    daily_sketches = clicks.groupBy(to_date("click_time").alias("day")).agg(
        count("*").alias("clicks"), distinct_sketch("uid").alias("sketch")
    )
    day_offsets = explode(sequence(lit(0), lit(max(ACTIVE_USER_WINDOW_DAYS) - 1)))
    lag = col("days_later")
    user_estimates = [
        sketch_estimate(when(lag < window_days, col("sketch"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ACTIVE_USER_WINDOW_DAYS
    ]
    rolling_counts = (
        daily_sketches.withColumn("days_later", day_offsets)
        .groupBy(date_add("day", lag).alias("click_date"))
        .agg(F.sum(when(lag == 0, col("clicks"))).alias("clicks"), *user_estimates)
    )
    return rolling_counts.filter(col("clicks").isNotNull())


def build_user_profiles(
    users: DataFrame, orders: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Build one profile for each uid present in any of the three sources.

    Evaluate the result inside ``sets_by_sorting`` to reduce memory usage.
    """
    click_stats = distinct_subtotals(
        clicks,
        ["uid"],
        "pid",
        build_hot_key_condition(clicks, ["uid"]),
        count("*").alias("clicks"),
        F.max("click_time").alias("last_click"),
    ).withColumnRenamed("value_count", "page_count")
    orders = orders.filter(col("uid").isNotNull())
    order_stats = distinct_subtotals(
        parse_order_amounts(orders),
        ["uid"],
        "cate_id",
        build_hot_key_condition(orders, ["uid"]),
        count("*").alias("order_count"),
        F.sum("amount").alias("amount"),
    ).withColumnRenamed("value_count", "category_count")
    activity = click_stats.unionByName(order_stats, allowMissingColumns=True)
    subtotals = build_age_lookup(users).unionByName(activity, allowMissingColumns=True)
    # Each source has about one row per uid, so map-side aggregation would only waste memory.
    by_user = subtotals.repartition(choose_task_count(subtotals), "uid").groupBy("uid")
    profiles = by_user.agg(
        bool_or("is_known").alias("is_known"),
        F.min("age").alias("age"),
        F.sum("clicks").alias("clicks"),
        F.sum("page_count").alias("page_count"),
        F.max("last_click").alias("last_click"),
        F.sum("order_count").alias("order_count"),
        F.sum("category_count").alias("category_count"),
        total("amount").alias("amount"),
    )
    return profiles.fillna({"is_known": False, "age": UNKNOWN_AGE}).fillna(0)


def daily_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, unique visitors and first-time visitors per page and day."""
    return aggregate_by_page_day(
        visitor_clicks(read_table(spark, data_dir, "click_topic"))
    )


def page_clicks_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each page's clicks by visitor age, with an affinity score for each age."""
    messages, users = read_tables(spark, data_dir, "click_topic", "t_user")
    return compute_page_age_affinity(visitor_clicks(messages), users)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return estimate_active_users(
        visitor_clicks(read_table(spark, data_dir, "click_topic"))
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one profile per user, combining age, click and order metrics."""
    users, orders, messages = read_tables(
        spark, data_dir, "t_user", "t_order", "click_topic"
    )
    profiles = build_user_profiles(users, orders, visitor_clicks(messages))
    with sets_by_sorting(spark):
        return write_new(profiles, f"{new_scratch_path(spark, 'profiles')}/table")
