"""Predict the probability that each buyer orders again within 30 days of a cut-off.

A logistic regression is trained with labels from the last 30 days before the cut-off and features
as of the start of that window. Scoring uses features as of the cut-off, so later orders cannot leak
into a score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from tallyhouse.models.saved import SavedModel, report_metrics
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import parse_order_dates, with_age

HORIZON_DAYS = 30

_LOOKBACK_DAYS = (7, 30, 60)
_COUNT_FEATURES = ("prior_orders", "active_days", "days_since_last", "days_since_first")


@dataclass(frozen=True)
class RepeatPurchaseModel(SavedModel):
    """A logistic model of repeat purchases: an intercept and one weight per named feature."""

    intercept: float
    weights: dict[str, float]

    def score(self, histories: DataFrame) -> DataFrame:
        """Add the predicted probability, ``score``, to the output of ``build_buyer_histories``."""
        features = _feature_columns()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return histories.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        )


def build_buyer_histories(
    orders: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Build each buyer's features as of the cut-off, with the ``bought_again`` label."""
    days_ago = col("days_ago")
    daily_counts = (
        parse_order_dates(orders.filter(col("uid").isNotNull()))
        .groupBy("uid", datediff(lit(cutoff), "buy_date").alias("days_ago"))
        .count()
    )
    buyers = daily_counts.groupBy("uid").agg(
        F.sum(when(days_ago > 0, col("count"))).alias("prior_orders"),
        count_if(days_ago > 0).alias("active_days"),
        F.min(when(days_ago > 0, days_ago)).alias("days_since_last"),
        F.max(days_ago).alias("days_since_first"),
        *[
            count_if(days_ago.between(1, days)).alias(f"active_in_{days}")
            for days in _LOOKBACK_DAYS
        ],
        bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
    )
    return with_age(buyers.filter(col("active_days") > 0), users, summed=True)


def fit_repeat_purchase(
    orders: DataFrame, users: DataFrame, cutoff: date
) -> RepeatPurchaseModel:
    """Fit on orders before the cut-off. Return a constant model if either class is missing."""
    examples = materialize(
        build_buyer_histories(orders, users, cutoff - timedelta(days=HORIZON_DAYS))
    )
    n_positive, n_negative = _count_outcomes(examples)
    if not (n_positive and n_negative):
        return RepeatPurchaseModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    features = _feature_columns()
    labelled = examples.select(
        array_to_vector(array(*features.values())).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labelled)
    weights = dict(zip(features, map(float, model.coefficients)))
    return RepeatPurchaseModel(model.intercept, weights)


def evaluate_scores(scored: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC, the mean score and the observed repeat purchase rate."""
    labelled = scored.select("score", col("bought_again").cast("double").alias("label"))
    mean_score, repeat_rate = labelled.agg(avg("score"), avg("label")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if repeat_rate not in (None, 0, 1) else None
    return {
        "area_under_roc": auc,
        "mean_score": mean_score,
        "share_bought_again": repeat_rate,
    }


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-06-01",
    folder: str | None = None,
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase in the 30 days from the cut-off."""
    orders, users = read_tables(spark, data_dir, "t_order", "t_user")
    cutoff_date = date.fromisoformat(cutoff)
    model = fit_repeat_purchase(orders, users, cutoff_date)
    folder = folder or new_scratch_path(spark, "repeat-purchase")
    model.save(spark, folder)
    scored = model.score(build_buyer_histories(orders, users, cutoff_date))
    scored = materialize(scored.select("uid", "prior_orders", "bought_again", "score"))
    report_metrics(spark, folder, evaluate_scores(scored))
    return scored


def _feature_columns() -> dict[str, Column]:
    count_cols = [*_COUNT_FEATURES, *[f"active_in_{days}" for days in _LOOKBACK_DAYS]]
    avg_purchase_interval = col("days_since_first") / col("active_days")
    return {
        **{f"log_{name}": log1p(name) for name in count_cols},
        "log_pauses_overdue": log1p(col("days_since_last") / avg_purchase_interval),
        "log_age": log1p(greatest("age", lit(0))),
        "is_known": col("is_known").cast("double"),
    }


def _count_outcomes(histories: DataFrame) -> tuple[int, int]:
    return histories.agg(
        count_if("bought_again"), count_if(~col("bought_again"))
    ).first()
