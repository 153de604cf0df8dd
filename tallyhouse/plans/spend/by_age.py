"""Spend reports by buyer age: breakdowns, top-N rankings and order amount quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    exists,
    get,
    greatest,
    least,
    percentile_approx,
    trim,
    try_divide,
    upper,
    when,
)

from tallyhouse.functions.text import TOTAL_TYPE, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import first_per_group, top_per_group
from tallyhouse.plans.totals.backfill import compute_buyer_spend, compute_buyer_totals
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import parse_order_amounts, with_age

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Amounts below this have at most 15 digits, so they round-trip through a double exactly.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def aggregate_spend_by_band_and_sex(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate spend by ten-year age band and sex; ``all`` marks subtotals and the grand total."""
    dedup_order = [asc_nulls_last("age"), asc_nulls_last("sex")]
    profiles = first_per_group(users.select("uid", "age", "sex"), ["uid"], dedup_order)
    age, sex = col("age"), upper(trim("sex"))
    buyers = compute_buyer_totals(orders).join(profiles, "uid", "left")
    group_totals = buyers.groupBy(
        when(age > 0, (age - age % 10).cast("string"))
        .otherwise("unknown")
        .alias("age_band"),
        when(sex.isin("F", "M"), sex).otherwise("unknown").alias("sex"),
    ).agg(
        F.sum("order_count").alias("order_count"),
        count("uid").alias("buyers"),
        total("amount").alias("amount"),
    )
    with_subtotals = group_totals.cube("age_band", "sex").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("buyers").alias("buyers"),
        total("amount").alias("amount"),
    )
    return with_subtotals.fillna("all")


def get_top_categories(
    orders: DataFrame, users: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top categories by spend for each buyer age."""
    categorised = orders.filter(col("cate_id").isNotNull())
    orders_with_age = parse_order_amounts(
        with_age(categorised.select("uid", "cate_id", "price", "discount"), users)
    )
    spend = orders_with_age.groupBy("age", "cate_id").agg(
        count("*").alias("order_count"), total("amount").alias("amount")
    )
    top_categories = top_per_group(spend, ["age"], [desc("amount"), "cate_id"], limit)
    return top_categories.select("age", "place", "cate_id", "order_count", "amount")


def get_top_buyers(orders: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top buyers per age and their share of that age's spend, excluding null uids."""
    buyers = compute_buyer_spend(orders.filter(col("uid").isNotNull()), users)
    age_totals = buyers.groupBy("age").agg(
        F.sum("amount").cast("double").alias("age_amount")
    )
    top_buyers = top_per_group(buyers, ["age"], [desc("amount"), "uid"], limit)
    share = try_divide(col("amount").cast("double"), "age_amount")
    return top_buyers.join(age_totals, "age").select(
        "age", "place", "uid", "amount", share.alias("spend_share")
    )


def estimate_amount_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate amount quantiles per age with a mergeable sketch; each is an actual order amount."""
    orders_with_age = parse_order_amounts(
        with_age(orders.select("uid", "price", "discount"), users)
    )
    amount = col("amount").cast("double")
    quantiles = percentile_approx(amount, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    age_stats = materialize(
        orders_with_age.groupBy("age").agg(
            count("*").alias("order_count"), quantiles.alias("estimates")
        )
    )
    estimates = {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
    if age_stats.filter(
        exists("estimates", lambda value: F.abs(value) >= _MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        values = [
            value.cast(TOTAL_TYPE).alias(name) for name, value in estimates.items()
        ]
        return age_stats.select("age", "order_count", *values)

    exact_amounts = [
        _recover_exact_amount(estimates[name], q).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        lookup_join(orders_with_age, age_stats, ["age"], "inner")
        .groupBy("age", "order_count")
        .agg(*exact_amounts)
    )


def spend_by_age_band_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net spend by ten-year age band and sex, with subtotals and a grand total."""
    return aggregate_spend_by_band_and_sex(
        *read_tables(spark, data_dir, "t_order", "t_user")
    )


def top_categories_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five categories by spend for each buyer age."""
    return get_top_categories(*read_tables(spark, data_dir, "t_order", "t_user"))


def top_buyers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten buyers per age and their share of that age's spend."""
    return get_top_buyers(*read_tables(spark, data_dir, "t_order", "t_user"))


def approx_amount_quantiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper quantiles of order amounts for each buyer age."""
    return estimate_amount_quantiles(*read_tables(spark, data_dir, "t_order", "t_user"))


def _recover_exact_amount(estimate: Column, quantile: float) -> Column:
    """Build an aggregate that recovers the exact amount from an estimate that lost precision.

    Several large amounts may round to the same double. Their residuals from the estimate are
    small, so a second sketch over the residuals distinguishes them.
    """
    amount = col("amount")
    decimal_estimate = estimate.cast(TOTAL_TYPE)
    residual = percentile_approx(
        (amount - decimal_estimate).cast("double"), quantile, _QUANTILE_ACCURACY
    )
    candidate = when(amount.cast("double") == estimate, amount)
    refined = F.max(decimal_estimate) + residual.cast(TOTAL_TYPE)
    return least(greatest(refined, F.min(candidate)), F.max(candidate)).cast(TOTAL_TYPE)
