"""Pre-load row key analysis: key collisions and table split points.

Both need only the joined row count per key prefix (order rows times user rows), so the full
user-order join is never computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.keys import key_prefix
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import build_rank_summary, weighted_split_points
from tallyhouse.plans.export.pairs import filter_orders_with_valid_keys
from tallyhouse.sources.tables import read_tables


def find_prefix_collisions(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Find key prefixes shared by multiple joined rows and count the rows that would be overwritten."""
    distinct_users = users.groupBy(users.columns).count()
    user_counts = distinct_users.groupBy("uid").agg(
        F.sum("count").alias("user_rows"), count("*").alias("different_users")
    )
    matched = lookup_join(
        filter_orders_with_valid_keys(orders), user_counts, ["uid"], "inner"
    )
    distinct_orders = matched.groupBy(*orders.columns, "different_users").agg(
        F.sum("user_rows").alias("pairs")
    )
    prefix_counts = distinct_orders.groupBy(key_prefix().alias("key_prefix")).agg(
        F.sum("pairs").alias("pairs"), F.sum("different_users").alias("distinct_pairs")
    )
    return prefix_counts.filter(col("pairs") > 1).withColumn(
        "lost_rows", col("pairs") - 1
    )


def compute_rowkey_split_points(
    users: DataFrame, orders: DataFrame, num_ranges: int
) -> DataFrame:
    """Return ``num_ranges - 1`` prefixes that split the export evenly, to within 0.2% of its rows."""
    order_keys = filter_orders_with_valid_keys(orders).select("uid", "buy_time")
    matched = lookup_join(order_keys, users.groupBy("uid").count(), ["uid"], "inner")
    summary = build_rank_summary(
        matched.withColumn("split_key", key_prefix()), "split_key", "count"
    )
    return weighted_split_points(summary, "split_key", "count", num_ranges)


def put_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that would overwrite each other if keyed only by uid and purchase time."""
    return find_prefix_collisions(*read_tables(spark, data_dir, "t_user", "t_order"))


def approx_rowkey_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Estimate row key boundaries that split the planned export into equal-sized ranges."""
    return compute_rowkey_split_points(
        *read_tables(spark, data_dir, "t_user", "t_order"), num_ranges
    )
