"""Audits for user data issues that drop, duplicate or misattribute orders in the export and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.totals.backfill import compute_buyer_spend
from tallyhouse.scratch import materialize
from tallyhouse.sources.feeds import USER_FEED
from tallyhouse.sources.tables import USER_DETAIL_COLUMNS, read_tables
from tallyhouse.sources.warehouse import UNKNOWN_AGE, build_age_lookup


def find_join_issues(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Find uids whose rows are dropped or duplicated by the user-order join."""
    has_uid = col("uid").isNotNull()
    user_counts = (
        users.filter(has_uid)
        .groupBy("uid")
        .agg(
            count("*").alias("user_rows"), count_distinct("age").alias("distinct_ages")
        )
    )
    order_counts = (
        orders.filter(has_uid).groupBy("uid").agg(count("*").alias("order_rows"))
    )
    finding = (
        when(col("user_rows") == 0, "no_user")
        .when(col("order_rows") == 0, "no_orders")
        .when(col("user_rows") > 1, "multiplied")
    )
    joined_counts = user_counts.join(order_counts, "uid", "full").fillna(0)
    return joined_counts.filter(finding.isNotNull()).select(
        "uid",
        finding.alias("finding"),
        "user_rows",
        "order_rows",
        (col("user_rows") * col("order_rows")).alias("joined_rows"),
        "distinct_ages",
    )


def diff_user_sources(user_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Find uids whose records differ between the files and the table, compared as strings."""
    fields = list(USER_FEED.fields)
    string_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in USER_DETAIL_COLUMNS
    ]
    file_records = USER_FEED.records(user_lines).select(
        *fields, lit(True).alias("from_file")
    )
    table_records = users.filter(col("uid").isNotNull()).select(
        "uid", *string_cols, lit(False)
    )
    records = (
        file_records.union(table_records)
        .groupBy(fields)
        .agg(
            bool_or("from_file").alias("filed"),
            bool_or(~col("from_file")).alias("tabled"),
        )
    )
    uid_summary = records.groupBy("uid").agg(
        when(~bool_or("tabled"), "not_in_table")
        .when(~bool_or("filed"), "not_in_files")
        .otherwise("different")
        .alias("finding"),
        count_if(~col("tabled")).alias("file_only"),
        count_if(~col("filed")).alias("table_only"),
        count_if(col("filed") & col("tabled")).alias("in_both"),
    )
    return uid_summary.filter(col("file_only") + col("table_only") > 0)


def find_likely_aliases(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each unknown buyer's spend and the known user with the same normalized uid.

    Normalization ignores surrounding spaces, case and leading zeros. ``candidates`` counts the
    matching users, and ``likely_uid`` is set only when there is exactly one match.
    """
    normalized_uid = regexp_replace(lower(trim("uid")), "^0+(?=[0-9])", "").alias(
        "spelling"
    )
    is_unique = count("*") == 1
    grouped_users = build_age_lookup(users).groupBy(normalized_uid)
    alias_lookup = grouped_users.agg(
        count("*").alias("candidates"),
        when(is_unique, F.min("uid")).alias("likely_uid"),
        when(is_unique, coalesce(F.min("age"), lit(UNKNOWN_AGE))).alias("likely_age"),
    )
    buyers = compute_buyer_spend(orders.filter(col("uid").isNotNull()), users)
    unknown_buyers = buyers.filter(~col("is_known")).select(
        "uid", "order_count", "amount", normalized_uid
    )
    matched = lookup_join(materialize(unknown_buyers), alias_lookup, ["spelling"])
    return matched.drop("spelling").fillna({"candidates": 0})


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose rows the join drops or duplicates, with their number of distinct ages."""
    return find_join_issues(*read_tables(spark, data_dir, "t_user", "t_order"))


def user_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the user files (read by the export) with the user table (read by the totals)."""
    return diff_user_sources(*read_tables(spark, data_dir, "user_lines", "t_user"))


def unknown_buyer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers who default to age 0 because they have no user record, with likely matches."""
    return find_likely_aliases(*read_tables(spark, data_dir, "t_user", "t_order"))
