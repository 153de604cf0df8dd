"""Frequent itemset mining over the categories each buyer has ordered from."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyhouse.operators.itemsets import frequent_sets
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table


def mine_frequent_category_sets(
    orders: DataFrame, min_support: float = 0.02, min_buyers: int = 20
) -> DataFrame:
    """Find all frequent category sets, treating each buyer's full order history as one basket."""
    purchases = orders.select(col("uid").alias("holder"), col("cate_id").alias("item"))
    buyer_categories = materialize(purchases.dropna().distinct())
    buyer_count = buyer_categories.select("holder").distinct().count()
    min_count = max(min_buyers, math.ceil(Fraction(str(min_support)) * buyer_count), 1)
    return frequent_sets(buyer_categories, buyer_count, min_count).select(
        col("items").alias("categories"),
        size("items").alias("set_size"),
        col("holders").alias("buyers"),
        (col("holders") / max(buyer_count, 1)).alias("support"),
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all category sets, of any size, with at least 2% support and at least 20 buyers."""
    return mine_frequent_category_sets(read_table(spark, data_dir, "t_order"))
