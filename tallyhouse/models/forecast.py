"""Top-down forecast of each category's daily net spend, as its historical share of the shop total.

The total is modelled with weekly seasonality and a constant growth rate. Both are estimated with
medians, so they are robust to promotions and outlier orders, and both are shared across categories
so that small ones do not overfit. All days before the cut-off are used, with recent days weighted
more heavily.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    percentile,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import TOTAL_TYPE, total
from tallyhouse.models.saved import report_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import parse_order_dates, parse_order_amounts

_DAYS_PER_WEEK = 7
# Growth is estimated by comparing the same weekday at these lags, in weeks.
_TREND_LAG_WEEKS = (1, 2, 4, 8, 16)


def forecast_spend(
    orders: DataFrame, cutoff: date, horizon_days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Return actual and forecast daily spend from the cut-off, for each category seen before it.

    ``baseline_amount`` is the spend on the same weekday of the last week before the cut-off.
    """
    day = col("day")
    valid_orders = parse_order_amounts(
        parse_order_dates(orders.filter(col("cate_id").isNotNull()))
    )
    by_day = valid_orders.withColumn("day", datediff("buy_date", lit(cutoff))).filter(
        day < horizon_days
    )
    series = materialize(
        by_day.groupBy("cate_id", "day").agg(total("amount").alias("amount"))
    )
    decay = 0.5 ** (1 / half_life_days)
    amount = col("amount").cast("double")
    sums = [F.sum(amount).alias("net"), F.sum(F.abs(amount)).alias("gross")]
    weight = F.pow(decay, -day).alias("weight")
    daily_totals = materialize(series.filter(day < 0).groupBy("day").agg(*sums, weight))
    growth = _estimate_daily_growth(daily_totals)
    levels = _estimate_weekday_levels(daily_totals, growth, decay)
    total_forecast = [
        levels[n % _DAYS_PER_WEEK] * math.exp(growth * n) for n in range(horizon_days)
    ]

    # Each daily share is bounded to [-1, 1], which limits the influence of outlier orders.
    share = F.sum(col("weight") * try_divide(amount, "gross"))
    spend_entry = when(day >= -_DAYS_PER_WEEK, struct("day", "amount"))
    categories = (
        lookup_join(series, daily_totals, ["day"])
        .groupBy("cate_id")
        .agg(
            (
                zeroifnull(share) / (daily_totals.agg(F.sum("weight")).first()[0] or 1)
            ).alias("share"),
            map_from_entries(collect_list(spend_entry)).alias("spend"),
            F.min("day").alias("first_day"),
        )
    )

    def get_spend(day_offset: Column) -> Column:
        return zeroifnull(col("spend")[day_offset]).cast(TOTAL_TYPE)

    forecast_days = posexplode(lit(total_forecast)).alias("day", "shop_amount")
    return (
        categories.filter(col("first_day") < 0)
        .select("*", forecast_days)
        .select(
            "cate_id",
            date_add(lit(cutoff), day).alias("buy_date"),
            get_spend(day).alias("actual_amount"),
            (col("share") * col("shop_amount")).alias("forecast_amount"),
            get_spend(day % _DAYS_PER_WEEK - _DAYS_PER_WEEK).alias("baseline_amount"),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Compute the total absolute error of the forecast and of the same-weekday baseline."""
    errors = [
        F.sum(F.abs(col(pred_col) - col("actual_amount"))).cast("double").alias(name)
        for name, pred_col in (
            ("error", "forecast_amount"),
            ("baseline_error", "baseline_amount"),
        )
    ]
    return forecast.agg(*errors).first().asDict()


def daily_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-06-17",
    folder: str | None = None,
) -> DataFrame:
    """Forecast each category's daily spend for two weeks from the cut-off, alongside actuals."""
    forecast = forecast_spend(
        read_table(spark, data_dir, "t_order"), date.fromisoformat(cutoff)
    )
    report_metrics(
        spark,
        folder or new_scratch_path(spark, "forecast"),
        evaluate_forecast(forecast),
    )
    return forecast.drop("baseline_amount")


def _estimate_daily_growth(daily_totals: DataFrame) -> float:
    """Estimate the median daily change in log spend, shrunk towards zero when it is noisy."""
    log_spend = daily_totals.filter(col("net") > 0).select(
        "day", log("net").alias("log")
    )
    lagged = log_spend.withColumn(
        "lag", explode(lit([_DAYS_PER_WEEK * weeks for weeks in _TREND_LAG_WEEKS]))
    )
    shifted = lagged.select(col("day") + col("lag"), "lag", "log").toDF(
        "day", "lag", "before"
    )
    slope = (col("log") - col("before")) / col("lag")
    pairs = log_spend.join(shifted, "day")
    quartiles, n_pairs = pairs.agg(
        percentile(slope, [0.25, 0.5, 0.75]), count("*")
    ).first()
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    return median and median**3 / (median**2 + (q3 - q1) ** 2 / n_pairs)


def _estimate_weekday_levels(
    daily_totals: DataFrame, growth: float, decay: float
) -> list[float]:
    """Estimate the expected spend per weekday, starting with the cut-off's weekday: the weighted
    median of detrended spend on days with sales, times the weighted fraction of such days.
    """
    frequency = greatest(ceil(col("weight") * 10**6), lit(1))
    median_spend = exp(percentile(log("net") - growth * col("day"), 0.5, frequency))
    by_weekday = daily_totals.filter(col("net") > 0).groupBy(
        pmod("day", lit(_DAYS_PER_WEEK))
    )
    levels = [0.0] * _DAYS_PER_WEEK
    summaries = by_weekday.agg(median_spend, F.sum("weight"), F.min("day"))
    for weekday, level, weight, first_day in summaries.collect():
        if weight and math.isfinite(level):
            total_weight = sum(
                decay**-day for day in range(first_day, 0, _DAYS_PER_WEEK)
            )
            levels[weekday] = level * weight / total_weight
    return levels
