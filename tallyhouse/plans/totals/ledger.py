"""Daily history of the result table, rebuilt from the messages.

The table itself stores only the current totals. The ledger shows which day a total changed and
provides the values to restore after a bad write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, zeroifnull

from tallyhouse.functions.keys import BUY_PREFIX, CLICK_PREFIX, result_key
from tallyhouse.functions.text import TOTAL_TYPE, total
from tallyhouse.operators.totals import opening_totals
from tallyhouse.sources.messages import page_clicks, placed_orders
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import with_age


def build_daily_ledger(
    clicks: DataFrame, orders: DataFrame, users: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute the message count, ``delta`` and closing total per key and arrival date."""
    day = to_date("arrived_at").alias("arrival_date")
    message_count = count("*").alias("messages")
    by_page = page_clicks(clicks).groupBy(
        result_key(CLICK_PREFIX, "pid").alias("result_key"), day
    )
    orders_with_age = with_age(
        placed_orders(orders).select("uid", "amount", "arrived_at"), users
    )
    by_age = orders_with_age.groupBy(
        result_key(BUY_PREFIX, "age").alias("result_key"), day
    )
    daily = by_page.agg(
        message_count, count("*").cast(TOTAL_TYPE).alias("delta")
    ).unionByName(by_age.agg(message_count, total("amount").alias("delta")))
    running_delta = F.sum("delta").over(
        Window.partitionBy("result_key").orderBy("arrival_date")
    )
    closing = (
        (zeroifnull("old_total") + running_delta)
        .cast(TOTAL_TYPE)
        .alias("closing_total")
    )
    return daily.join(opening_totals(stored), "result_key", "left").select(
        *daily.columns, closing
    )


def totals_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily delta and closing total for each result key."""
    table_names = ("click_topic", "order_topic", "t_user", "stored_totals")
    return build_daily_ledger(*read_tables(spark, data_dir, *table_names))
