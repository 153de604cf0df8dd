"""Estimate buyers' ages from their purchases, to attribute the spend reported under age 0.

Each known age is one group in a preference model. A buyer's estimated age is the median of the
group ages, weighted by the buyer's membership probabilities.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    lit,
    right,
    struct,
    when,
)

from tallyhouse.models import tastes
from tallyhouse.models.saved import SavedModel, report_metrics
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.tables import read_tables

VALID_AGE_RANGE = (1, 120)
# Buyers whose uid ends in one of these characters are held out for evaluation.
TEST_UID_SUFFIXES = ("3", "8")

_DEFAULT_AGE = 35


@dataclass(frozen=True)
class _SavedGroups(SavedModel):
    ages: list[int]
    sizes: list[int]


class AgeModel(tastes.PreferenceModel):
    """A preference model with one group per age."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> AgeModel:
        groups = _SavedGroups.load(spark, folder)
        return cls(groups.ages, groups.sizes, spark.read.parquet(f"{folder}/tastes"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model for later jobs to load. ``folder`` must not already contain a model."""
        write_new(self.table, f"{folder}/tastes")
        _SavedGroups(self.groups, self.sizes).save(spark, folder)

    def median_age(self) -> int:
        """Return the median training age, which is the best constant prediction."""
        return self.groups[
            bisect_left(list(accumulate(self.sizes)), sum(self.sizes) / 2)
        ]

    def estimate(self, orders: DataFrame) -> DataFrame:
        """Return ``uid`` and ``estimated_age`` for each buyer in ``orders``."""
        return self.estimate_from(tastes.compute_purchase_weights(orders))

    def estimate_from(self, purchases: DataFrame) -> DataFrame:
        """Estimate ages from the output of ``tastes.compute_purchase_weights``."""

        def add_probability(acc: Column, prob: Column) -> Column:
            cumulative_prob = acc.reached + prob
            n_younger = acc.younger + (cumulative_prob < 0.5).cast("int")
            return struct(cumulative_prob.alias("reached"), n_younger.alias("younger"))

        median_index = aggregate(
            "chances", expr("struct(0D AS reached, 0 AS younger)"), add_probability
        ).younger
        age = lit(self.groups)[median_index].cast("double").alias("estimated_age")
        return self.memberships(purchases).select("uid", age)


def with_cohort(buyers: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``known_age`` (the minimum valid age per uid) and ``cohort`` (train, test or unknown)."""
    valid_users = users.filter(col("age").between(*VALID_AGE_RANGE))
    known_ages = valid_users.groupBy("uid").agg(F.min("age").alias("known_age"))
    cohort = (
        when(col("known_age").isNull(), "unknown")
        .when(right("uid", lit(1)).isin(*TEST_UID_SUFFIXES), "test")
        .otherwise("train")
    )
    return buyers.join(known_ages, "uid", "left").withColumn("cohort", cohort)


def fit_age_model(purchases: DataFrame, buyers: DataFrame) -> AgeModel:
    """Fit the model on the purchases and ages of the train cohort."""
    train_buyers = buyers.filter(col("cohort") == "train").withColumnRenamed(
        "known_age", "group"
    )
    if model := tastes.fit_preference_model(purchases, train_buyers):
        return AgeModel(model.groups, model.sizes, model.table)
    empty_preferences = purchases.limit(0).selectExpr("cate_id", "array(1D) AS tastes")
    return AgeModel([_DEFAULT_AGE], [1], empty_preferences)


def evaluate_age_estimates(
    estimates: DataFrame, baseline_age: float
) -> dict[str, float | None]:
    """Compute the test cohort's mean absolute error for the model and for a constant baseline."""
    metrics = estimates.filter(col("cohort") == "test").agg(
        count("*").alias("test_buyers"),
        avg(F.abs(col("estimated_age") - col("known_age"))).alias("error"),
        avg(F.abs(baseline_age - col("known_age"))).alias("baseline_error"),
    )
    return metrics.first().asDict()


def buyer_age_estimates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each buyer's age from their orders, alongside the known age where available."""
    orders, users = read_tables(spark, data_dir, "t_order", "t_user")
    purchases = tastes.compute_purchase_weights(orders)
    buyers = materialize(with_cohort(purchases.select("uid").distinct(), users))
    model = fit_age_model(purchases, buyers)
    folder = folder or new_scratch_path(spark, "ages")
    model.save(spark, folder)
    estimates = materialize(buyers.join(model.estimate_from(purchases), "uid"))
    report_metrics(spark, folder, evaluate_age_estimates(estimates, model.median_age()))
    return estimates
