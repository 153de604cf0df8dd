"""Multinomial naive Bayes model of buyer groups' category preferences.

A group's preferences are the distribution of its purchases over categories. They are stored in a
table with one row per category, fitted with one aggregation and applied with a join and a sum, so
the number of categories is unbounded. Only a few values per group are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    collect_list,
    exp,
    expr,
    lit,
    log,
    log1p,
    map_from_entries,
    rint,
    size,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Pseudo-count that smooths each group's category distribution towards the overall one.
_PRIOR_PURCHASES = 20


@dataclass(frozen=True)
class PreferenceModel:
    """Fitted model: ``groups`` in ascending order, their ``sizes``, and a ``table`` that maps each
    ``cate_id`` to ``tastes``, an array of the category's probability in each group."""

    groups: list[int]
    sizes: list[int]
    table: DataFrame

    def memberships(self, purchases: DataFrame) -> DataFrame:
        """Return each ``uid`` with ``chances``, its posterior probability for each group.

        Categories not seen in training are ignored.
        """
        log_probs = transform("tastes", lambda p: _round_for_exact_sum(log(p))).alias(
            "logs"
        )
        joined = lookup_join(
            purchases, self.table.select("cate_id", log_probs), ["cate_id"]
        )
        log_priors = enumerate(map(math.log, self.sizes))
        exprs = [
            f"{log_prior}D + nvl(sum(weight * logs[{i}]), 0)"
            for i, log_prior in log_priors
        ]
        scores = joined.groupBy("uid").agg(
            expr(f"array({', '.join(exprs)})").alias("evidence")
        )
        odds = _transform_with_scalar(
            "evidence", array_max("evidence"), lambda x, x_max: exp(x - x_max)
        )
        odds_sum = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        posteriors = _transform_with_scalar("odds", odds_sum, try_divide).alias(
            "chances"
        )
        return scores.withColumn("odds", odds).select("uid", posteriors)


def compute_purchase_weights(orders: DataFrame) -> DataFrame:
    """Compute a ``weight`` per uid and category, log-scaled to dampen habitual repeat purchases."""
    order_counts = (
        orders.filter(col("uid").isNotNull()).groupBy("uid", "cate_id").count()
    )
    weight = _round_for_exact_sum(log1p("count")).alias("weight")
    return materialize(order_counts.select("uid", "cate_id", weight))


def fit_preference_model(
    purchases: DataFrame, members: DataFrame
) -> PreferenceModel | None:
    """Fit on the purchases of ``members`` (``uid``, ``group``); return None without members."""
    categorised = purchases.dropna(subset="cate_id")
    labelled = lookup_join(
        categorised, members.select("uid", "group"), ["uid"], "inner"
    )
    # Add a null-category row per member to compute group sizes in the same pass.
    size_rows = members.select("group", lit(1).alias("size"))
    grouped = labelled.unionByName(size_rows, allowMissingColumns=True).groupBy(
        "group", "cate_id"
    )
    sums = materialize(
        grouped.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size"))
    )
    totals = (
        sums.groupBy("group").agg(F.sum("size"), zeroifnull(F.sum("weight"))).collect()
    )
    if not totals:
        return None
    groups, sizes, weights = map(list, zip(*sorted(totals)))
    categories = (
        sums.dropna(subset="cate_id")
        .groupBy("cate_id")
        .agg(
            map_from_entries(collect_list(struct("group", "weight"))).alias("own"),
            (_PRIOR_PURCHASES * F.sum("weight") / (sum(weights) or 1)).alias("prior"),
        )
    )
    prob_exprs = [
        f"(nvl(own[{g}], 0) + prior) / {w + _PRIOR_PURCHASES}D"
        for g, w in zip(groups, weights)
    ]
    table = categories.selectExpr(
        "cate_id", f"array({', '.join(prob_exprs)}) AS tastes"
    )
    return PreferenceModel(groups, sizes, materialize(table))


def _transform_with_scalar(
    array_col: str, scalar: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(element, scalar)`` to each element, evaluating ``scalar`` once per array."""
    return zip_with(
        array_col, array_repeat(scalar, size(array_col)), lambda a, b: func(a, b)
    )


def _round_for_exact_sum(value: Column) -> Column:
    """Round to a multiple of 2**-14 so that floating-point sums do not depend on row order."""
    return rint(value * 2**14) / 2**14
