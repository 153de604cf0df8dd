"""Join orders to users and generate unique, ordered row keys for the joined rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.keys import ROW_NUMBER_DIGITS, numbered_rowkey
from tallyhouse.operators.cells import ROW_COLUMNS
from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.numbering import number_rows, sort_balanced
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sources.tables import (
    ORDER_DETAIL_COLUMNS,
    USER_DETAIL_COLUMNS,
    read_tables,
)

log = logging.getLogger(__name__)

# Sort by every column so only identical rows tie, which keeps row keys deterministic across runs.
USER_ORDER_SORT_COLUMNS = (
    "uid",
    "buy_time",
    *USER_DETAIL_COLUMNS,
    *ORDER_DETAIL_COLUMNS,
)


@dataclass(frozen=True)
class KeyedUserOrders:
    """Joined rows with ``row_index`` and ``rowkey``, and whether any index exceeds the padding width."""

    rows: DataFrame
    count: int
    outgrew_padding: bool


def join_users_to_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join users to orders on uid. Duplicate users fan out and unmatched rows are dropped."""
    user_details = users.select("uid", *USER_DETAIL_COLUMNS)
    order_details = orders.select("uid", "buy_time", *ORDER_DETAIL_COLUMNS).filter(
        col("uid").isNotNull()
    )
    return many_to_many_join(order_details, user_details, ["uid"]).select(*ROW_COLUMNS)


def filter_orders_with_valid_keys(
    orders: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return orders with non-null ``uid`` and ``buy_time``, optionally quarantining the rest."""
    has_key = col("uid").isNotNull() & col("buy_time").isNotNull()
    if quarantine is not None:
        quarantine.keep("orders", orders.filter(~has_key))
    return orders.filter(has_key)


def with_rowkeys(
    user_orders: DataFrame, start: int = 0, digits: int = ROW_NUMBER_DIGITS
) -> KeyedUserOrders:
    """Assign consecutive row numbers in sort order and build row keys from them.

    Row numbers that exceed the padding width stay unique, but keys for the same user and day no
    longer sort numerically. This logs a warning; increase ``digits`` for over a billion rows.
    """
    numbered, count = number_rows(
        user_orders, USER_ORDER_SORT_COLUMNS, "row_index", start
    )
    exceeds_padding = count > 0 and start + count > 10**digits
    if exceeds_padding:
        log.warning(
            "row numbers reach %d and outgrow %d digits", start + count - 1, digits
        )
    rowkey = numbered_rowkey("row_index", digits).alias("rowkey")
    return KeyedUserOrders(
        numbered.select("row_index", rowkey, *ROW_COLUMNS), count, exceeds_padding
    )


def write_joined(users: DataFrame, orders: DataFrame, output_path: str) -> DataFrame:
    """Register temp views ``t_user`` and ``t_order``, and write their join in lexicographic order."""
    users.createOrReplaceTempView("t_user")
    orders.createOrReplaceTempView("t_order")
    return write_new(
        sort_balanced(join_users_to_orders(users, orders), ["uid", "buy_time"]),
        output_path,
    )


def user_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join users to orders and write the ten-column result sorted by uid and purchase time."""
    users, orders = read_tables(spark, data_dir, "t_user", "t_order")
    return write_joined(
        users, orders, f"{new_scratch_path(spark, 'user-orders')}/table"
    )


def user_order_rowkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined orders with consecutive row numbers in sort order and the derived row keys."""
    users, orders = read_tables(spark, data_dir, "t_user", "t_order")
    quarantine = Quarantine(spark, f"{new_scratch_path(spark, 'rowkeys')}/quarantine")
    return with_rowkeys(
        join_users_to_orders(users, filter_orders_with_valid_keys(orders, quarantine))
    ).rows
