"""Parsing and lookups for the untyped order table and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from tallyhouse.functions.text import money, real_date
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.tables import USER_DETAIL_COLUMNS

# Default age for buyers who are missing from the user table or have a null age.
UNKNOWN_AGE = 0

# A user's latest update in this sort order takes precedence, regardless of arrival order.
UPDATE_SORT_COLUMNS = ("changed_at", "update_id")


def parse_order_amounts(orders: DataFrame) -> DataFrame:
    """Parse price and discount, drop invalid orders, and add ``amount`` (price minus discount).

    Quantity does not affect the amount.
    """
    parsed = with_parsed(orders, price=money("price"), discount=money("discount"))
    valid_orders = parsed.filter(col("price").isNotNull() & col("discount").isNotNull())
    return valid_orders.withColumn("amount", col("price") - col("discount"))


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Parse ``buy_time`` into ``buy_date``, dropping orders without a valid date."""
    return with_parsed(orders, buy_date=real_date("buy_time")).filter(
        col("buy_date").isNotNull()
    )


def to_initial_updates(users: DataFrame) -> DataFrame:
    """Deduplicate users by uid into updates with null timestamps, which sort before all others."""
    valid_users = users.filter(col("uid").isNotNull())
    deduplicated = first_per_group(
        valid_users, ["uid"], [asc_nulls_last(name) for name in USER_DETAIL_COLUMNS]
    )
    null_sort_columns = dict.fromkeys(UPDATE_SORT_COLUMNS, lit(None))
    return deduplicated.withColumns({**null_sort_columns, "is_deleted": lit(False)})


def build_age_lookup(users: DataFrame) -> DataFrame:
    """Return the minimum age per non-null uid, so duplicate users do not cause join fan-out."""
    valid_users = users.filter(col("uid").isNotNull())
    return valid_users.groupBy("uid").agg(
        F.min("age").alias("age"), lit(True).alias("is_known")
    )


def with_age(df: DataFrame, users: DataFrame, summed: bool = False) -> DataFrame:
    """Add each uid's ``age`` (default: ``UNKNOWN_AGE``) and an ``is_known`` flag for matched users.

    Set ``summed`` if the input is pre-aggregated to a few rows per uid, to skip hot key detection.
    """
    age_lookup = build_age_lookup(
        prefilter_by_keys(users.select("uid", "age"), df, ["uid"])
    )
    joined = (
        df.join(age_lookup, "uid", "left")
        if summed
        else lookup_join(df, age_lookup, ["uid"])
    )
    return joined.withColumns(
        {
            "age": coalesce("age", lit(UNKNOWN_AGE)),
            "is_known": col("is_known").isNotNull(),
        }
    )
