"""Recommend categories a buyer has not purchased from, based on buyers with similar preferences.

Buyers are initially grouped by their top category, then reassigned to their most likely group for
a few iterations. Each group ranks all categories by preference, and each buyer gets their group's
top unpurchased categories. There are no pairwise comparisons between buyers, and the candidates per
buyer are limited to the number of categories they purchased plus the number of recommendations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
)

from tallyhouse.models import tastes
from tallyhouse.models.saved import report_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import parse_order_dates


class Recommender:
    """Generates top-k category recommendations from an order history."""

    def __init__(self, history: DataFrame, top_k: int = 5):
        self.places = top_k
        self.bought = tastes.compute_purchase_weights(
            history.filter(col("cate_id").isNotNull())
        )
        categories = self.bought.groupBy("cate_id").agg((-count("*")).alias("rarity"))
        self.popular, self.category_count = number_rows(
            categories, ["rarity", "cate_id"], "rank"
        )

    def fit(
        self, n_groups: int = 32, iterations: int = 3
    ) -> tastes.PreferenceModel | None:
        """Cluster buyers by preference with classification EM; return None without purchases."""
        by_buyer = lookup_join(self.bought, self.popular, ["cate_id"], "inner").groupBy(
            "uid"
        )
        top_category_rank = max_by("rank", struct("weight", "rank"))
        assignments = by_buyer.agg(
            (top_category_rank % n_groups).cast("int").alias("group")
        )
        model = tastes.fit_preference_model(self.bought, materialize(assignments))
        for _ in range(iterations if model else 0):
            model = tastes.fit_preference_model(self.bought, self._members(model))
        return model

    def by_taste(self, model: tastes.PreferenceModel | None) -> DataFrame:
        """Return ``uid``, ``place`` and ``cate_id`` for each buyer's top unpurchased categories."""
        if model is None:
            return self.by_popularity()
        preferences = model.table.select(
            "cate_id", posexplode("tastes").alias("group", "taste")
        )
        sort_cols = ["group", "rarity", "cate_id"]
        rankings, _ = number_rows(
            preferences.withColumn("rarity", -col("taste")), sort_cols, "rank"
        )
        first_rank = col("group").cast("bigint") * self.category_count
        buyers = self._tried().join(self._members(model), "uid")
        return self._first_untried(
            buyers.withColumn("first_rank", first_rank), rankings
        )

    def by_popularity(self) -> DataFrame:
        """Return the baseline: each buyer's unpurchased categories with the most buyers."""
        return self._first_untried(
            self._tried().withColumn("first_rank", lit(0)), self.popular
        )

    def _tried(self) -> DataFrame:
        return self.bought.groupBy("uid").agg(count("*").alias("tried"))

    def _members(self, model: tastes.PreferenceModel) -> DataFrame:
        """Assign each buyer the index of their most likely ``group`` in the model."""
        group_index = array_position("chances", array_max("chances")).cast("int") - 1
        return materialize(
            model.memberships(self.bought).select("uid", group_index.alias("group"))
        )

    def _first_untried(self, buyers: DataFrame, rankings: DataFrame) -> DataFrame:
        """Select each buyer's top unpurchased categories, over-fetching to cover purchased ones."""
        n_candidates = least(col("tried") + self.places, lit(self.category_count))
        ranks = explode(
            sequence("first_rank", col("first_rank") + n_candidates - 1)
        ).alias("rank")
        candidates = lookup_join(
            buyers.select("uid", ranks), rankings.select("rank", "cate_id"), ["rank"]
        )
        unpurchased = candidates.join(self.bought, ["uid", "cate_id"], "left_anti")
        recommendations = top_per_group(unpurchased, ["uid"], ["rank"], self.places)
        return recommendations.select("uid", "place", "cate_id")


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the recommendations whose buyer later ordered from the recommended category."""
    return recommendations.join(holdout, ["uid", "cate_id"], "left_semi").count()


def category_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-06-01",
    folder: str | None = None,
) -> DataFrame:
    """Recommend five unpurchased categories per buyer, based on orders before the cut-off."""
    orders = parse_order_dates(read_table(spark, data_dir, "t_order"))
    is_history = col("buy_date") < date.fromisoformat(cutoff)
    recommender = Recommender(orders.filter(is_history))
    folder = folder or new_scratch_path(spark, "recommendations")
    recommendations = write_new(
        recommender.by_taste(recommender.fit()), f"{folder}/table"
    )
    holdout = materialize(
        orders.filter(~is_history).select("uid", "cate_id").distinct()
    )
    predictions = {
        "hits": recommendations,
        "baseline_hits": recommender.by_popularity(),
    }
    report_metrics(
        spark,
        folder,
        {name: count_hits(df, holdout) for name, df in predictions.items()},
    )
    return recommendations
