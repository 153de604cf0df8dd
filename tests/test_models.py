"""Tests for held-out accuracy, data leakage, model persistence and degenerate inputs."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.models.ages import AgeModel, buyer_age_estimates
from tallyhouse.models.forecast import daily_spend_forecast, forecast_spend
from tallyhouse.models.recommendations import category_recommendations
from tallyhouse.models.repeat_purchase import (
    RepeatPurchaseModel,
    build_buyer_histories,
    repeat_purchase_scores,
)
from tallyhouse.models.segments import RFM_COLUMNS, SegmentModel, buyer_segments
from tallyhouse.sources.tables import ORDERS_SCHEMA, read_table, read_tables
from tests.checking import collect_sorted_rows, select
from tests.shops import create_df, write_tables


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/model"


def read_quality_report(model_dir: str) -> dict:
    return json.loads(Path(model_dir, "quality.json").read_text())


def write_modified_tables(
    tables: str, output_dir, orders="FROM t_order", users="FROM t_user"
) -> str:
    return write_tables(
        output_dir, t_order=select(tables, orders), t_user=select(tables, users)
    )


class TestSegments:
    def test_clusters_are_compact_and_saved_model_reproduces_assignments(
        self, spark, large_tables, folder
    ):
        segments_df = buyer_segments(spark, large_tables, folder)
        buyers = segments_df.toPandas()
        features = np.log1p(buyers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(buyers.segment).mean().to_numpy()
        distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert set(buyers.segment) == {0, 1, 2, 3, 4}
        assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
        assert (
            distances[buyers.index, buyers.segment].sum()
            <= 0.35 * (features**2).sum().sum()
        )
        reassigned_df = SegmentModel.load(spark, folder).assign(
            segments_df.drop("segment")
        )
        assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(segments_df)

    def test_rfm_metrics_are_exact_on_edge_case_data(self, spark, odd_tables):
        expected = select(
            odd_tables,
            "SELECT uid, max(max(buy_date)) OVER () - max(buy_date), count(*), sum(amount) "
            "FROM priced_orders WHERE uid IS NOT NULL AND buy_date IS NOT NULL GROUP BY uid",
        )
        assert collect_sorted_rows(
            buyer_segments(spark, odd_tables).drop("segment")
        ) == sorted(expected)

    @pytest.mark.parametrize("count", [1, 3])
    def test_assigns_distinct_segments_with_fewer_buyers_than_segments(
        self, spark, tmp_path, count
    ):
        orders = [
            (f"u{n}", "2024-04-01", f"{10**n}", "1", "c", "0") for n in range(count)
        ]
        segments_df = buyer_segments(spark, write_tables(tmp_path, t_order=orders))
        assert [row[-1] for row in collect_sorted_rows(segments_df)] == list(
            range(count)
        )


class TestRepeatPurchase:
    def test_scores_meet_auc_and_calibration_thresholds(
        self, spark, large_tables, folder
    ):
        scores_df = repeat_purchase_scores(spark, large_tables, folder=folder)
        scored = scores_df.toPandas()
        positives = scored.bought_again.sum()
        u_statistic = (
            scored.score.rank()[scored.bought_again].sum()
            - positives * (positives + 1) / 2
        )
        auc = u_statistic / (positives * (len(scored) - positives))
        assert auc >= 0.75
        assert read_quality_report(folder)["area_under_roc"] == pytest.approx(
            auc, abs=0.005
        )
        assert abs(scored.score.mean() - scored.bought_again.mean()) <= 0.1

        tables = read_tables(spark, large_tables, "t_order", "t_user")
        model = RepeatPurchaseModel.load(spark, folder)
        rescored_df = model.score(build_buyer_histories(*tables, date(2024, 6, 1)))
        assert collect_sorted_rows(
            rescored_df.select(scores_df.columns)
        ) == collect_sorted_rows(scores_df)

    def test_post_cutoff_orders_affect_labels_but_not_scores(
        self, spark, odd_tables, tmp_path
    ):
        expected = select(
            odd_tables,
            "SELECT uid, count(*) FILTER (buy_date < '2024-06-01') AS prior_orders, "
            "bool_or(buy_date BETWEEN '2024-06-01' AND '2024-06-30') "
            "FROM typed_orders WHERE uid IS NOT NULL GROUP BY uid HAVING prior_orders > 0",
        )
        actual = collect_sorted_rows(repeat_purchase_scores(spark, odd_tables))
        assert [row[:3] for row in actual] == sorted(expected)
        pre_cutoff_tables = write_modified_tables(
            odd_tables, tmp_path, "FROM t_order WHERE buy_time < '2024-06-01'"
        )
        pre_cutoff_scores = [
            row[3]
            for row in collect_sorted_rows(
                repeat_purchase_scores(spark, pre_cutoff_tables)
            )
        ]
        assert [row[3] for row in actual] == pytest.approx(pre_cutoff_scores)


class TestAges:
    def test_estimates_beat_median_baseline_on_test_set(
        self, spark, large_tables, folder
    ):
        estimates_df = buyer_age_estimates(spark, large_tables, folder)
        buyers = estimates_df.toPandas()
        test_set = buyers[buyers.cohort == "test"]
        median = buyers[buyers.cohort == "train"].known_age.median()
        mae = (test_set.estimated_age - test_set.known_age).abs().mean()
        assert mae <= 0.9 * (median - test_set.known_age).abs().mean()
        assert read_quality_report(folder)["error"] == pytest.approx(mae)
        orders = read_table(spark, large_tables, "t_order")
        reestimated_df = AgeModel.load(spark, folder).estimate(orders)
        assert collect_sorted_rows(reestimated_df) == collect_sorted_rows(
            estimates_df.select("uid", "estimated_age")
        )

    def test_every_buyer_has_a_cohort_and_test_ages_do_not_leak(
        self, spark, odd_tables, tmp_path
    ):
        expected = select(
            odd_tables,
            "SELECT uid, min(age) FILTER (age BETWEEN 1 AND 120) AS known, CASE WHEN known IS NULL "
            "THEN 'unknown' WHEN uid[-1] IN ('3', '8') THEN 'test' ELSE 'train' END "
            "FROM t_order LEFT JOIN t_user USING (uid) WHERE uid IS NOT NULL GROUP BY uid",
        )
        actual = collect_sorted_rows(buyer_age_estimates(spark, odd_tables))
        assert [row[:3] for row in actual] == sorted(expected)
        users = (
            "FROM t_user UNION ALL BY NAME SELECT unnest(['13', '28']) AS uid, 1 AS age"
        )
        perturbed = collect_sorted_rows(
            buyer_age_estimates(
                spark, write_modified_tables(odd_tables, tmp_path, users=users)
            )
        )
        assert [row[3] for row in perturbed] == [row[3] for row in actual]


class TestRecommendations:
    @staticmethod
    def checked(spark, tables, folder=None):
        """Return validated recommendations, candidates by popularity, and held-out purchases."""
        purchases = select(
            tables,
            "SELECT DISTINCT uid, cate_id, buy_date < '2024-06-01' FROM typed_orders "
            "WHERE uid IS NOT NULL AND cate_id IS NOT NULL AND buy_date IS NOT NULL",
        )
        history = {
            (uid, category) for uid, category, is_history in purchases if is_history
        }
        buyer_counts = Counter(category for _, category in history)
        popular = sorted(
            buyer_counts, key=lambda category: (-buyer_counts[category], category)
        )
        candidates = {
            uid: [c for c in popular if (uid, c) not in history]
            for uid in dict(history)
        }
        recommendations = defaultdict(list)
        for uid, rank, category in collect_sorted_rows(
            category_recommendations(spark, tables, folder=folder)
        ):
            recommendations[uid].append(category)
            assert (
                rank == len(set(recommendations[uid])) and category in candidates[uid]
            )
        assert all(
            len(recommendations[uid]) == min(5, len(candidates[uid]))
            for uid in candidates
        )
        return recommendations, candidates, {row[:2] for row in purchases if not row[2]}

    def test_hits_beat_popularity_baseline(self, spark, large_tables, folder):
        *rankings, held_out = self.checked(spark, large_tables, folder)
        hits, baseline = [
            sum((uid, c) in held_out for uid in ranking for c in ranking[uid][:5])
            for ranking in rankings
        ]
        assert hits >= 1.05 * baseline
        assert read_quality_report(folder) == {"hits": hits, "baseline_hits": baseline}

    def test_post_cutoff_orders_do_not_affect_recommendations(
        self, spark, odd_tables, tmp_path
    ):
        pre_cutoff_tables = write_modified_tables(
            odd_tables, tmp_path, "FROM t_order WHERE buy_time < '2024-06-01'"
        )
        assert (
            self.checked(spark, odd_tables)[0]
            == self.checked(spark, pre_cutoff_tables)[0]
        )


def test_long_tail_categories_affect_age_estimates_and_recommendations(spark, tmp_path):
    def make_orders(uids, categories):
        return [
            (uid, "2024-04-01", "1", "1", name, "0")
            for uid in uids
            for name in categories
        ]

    middle_aged, young, old = (
        [f"{n}{suffix}" for n in range(size)] for suffix, size in zip("cyo", (9, 6, 6))
    )
    orders = (
        make_orders(middle_aged, map(str, range(3000)))
        + make_orders(["new y"], ["y1"])
        + make_orders(["new o"], ["z1"])
    )
    orders += make_orders(young, ["y1", "y2"]) + make_orders(old, ["z1", "z2"])
    uids_by_age = {40: middle_aged, 20: young, 70: old}
    users = [
        (uid, age, None, None, None)
        for age, uids in uids_by_age.items()
        for uid in uids
    ]
    tables = write_tables(tmp_path, t_order=orders, t_user=users)
    estimates_df = buyer_age_estimates(spark, tables).where("cohort = 'unknown'")
    assert collect_sorted_rows(estimates_df.select("uid", "estimated_age")) == [
        ("new o", 70),
        ("new y", 20),
    ]
    top_ranked_df = category_recommendations(spark, tables).where(
        "uid LIKE 'new%' AND place = 1"
    )
    assert collect_sorted_rows(top_ranked_df) == [
        ("new o", 1, "z2"),
        ("new y", 1, "y2"),
    ]


class TestForecast:
    @staticmethod
    def checked(spark, tables):
        """Return validated forecast rows and actual daily spend per category."""
        query = (
            "SELECT cate_id, buy_date, sum(amount) FROM priced_orders "
            "WHERE cate_id IS NOT NULL AND buy_date IS NOT NULL GROUP BY ALL"
        )
        spend = {row[:2]: row[2] for row in select(tables, query)}
        cutoff = date(2024, 6, 17)
        known_categories = {category for category, day in spend if day < cutoff}
        keys = sorted(
            (category, cutoff + timedelta(n))
            for category in known_categories
            for n in range(14)
        )
        forecasts = collect_sorted_rows(daily_spend_forecast(spark, tables))
        assert [row[:3] for row in forecasts] == [
            (*key, spend.get(key, 0)) for key in keys
        ]
        assert np.isfinite([row[3] for row in forecasts]).all()
        return forecasts, spend

    def test_forecast_beats_seasonal_naive_baseline(self, spark, large_tables):
        forecasts, spend = self.checked(spark, large_tables)
        error = sum(
            abs(forecast - float(actual)) for _, _, actual, forecast in forecasts
        )
        assert error < sum(
            abs(spend.get((category, date(2024, 6, 10 + day.weekday())), 0) - actual)
            for category, day, actual, _ in forecasts
        )

    def test_forecast_is_finite_on_edge_case_data(self, spark, odd_tables):
        self.checked(spark, odd_tables)

    @staticmethod
    def forecast_from(spark, prices: dict):
        cutoff = date(2024, 6, 17)
        orders = [
            ("u", str(cutoff + timedelta(day)), f"{price:.2f}", "1", "c", "0")
            for day, price in prices.items()
        ]
        return [
            row[3]
            for row in collect_sorted_rows(
                forecast_spend(create_df(spark, ORDERS_SCHEMA, orders), cutoff)
            )
        ]

    def test_weekly_seasonality_ignores_outlier_and_post_cutoff_orders(self, spark):
        prices = {
            day: 900 if day == -3 or day >= 0 else 10 + day % 7
            for day in range(-28, 14)
        }
        expected = [10 + day % 7 for day in range(14)]
        assert self.forecast_from(spark, prices) == pytest.approx(expected)

    def test_old_order_contributes_to_sparse_category_forecast(self, spark):
        cutoff = date(2024, 6, 17)
        orders = [
            ("u", str(cutoff - timedelta(n)), "9", "1", "daily", "0")
            for n in range(1, 99)
        ]
        orders.append(("u", str(cutoff - timedelta(weeks=10)), "9", "1", "sparse", "0"))
        forecast = forecast_spend(
            create_df(spark, ORDERS_SCHEMA, orders), cutoff
        ).collect()
        assert (
            all(0 < row.forecast_amount < 9 for row in forecast) and len(forecast) == 28
        )

    @pytest.mark.parametrize("rate", [1.002, 1.05, 0.97])
    def test_extrapolates_exponential_trend(self, spark, rate):
        prices = [10**6 * (10 + day % 7) * rate**day for day in range(-28, 14)]
        history = dict(enumerate(prices[:28], start=-28))
        assert self.forecast_from(spark, history) == pytest.approx(prices[28:])


@pytest.mark.parametrize("category", ["c", None])
def test_models_handle_small_set_of_identical_buyers(spark, tmp_path, category):
    orders = [(uid, "2024-04-01", "0.1", "1", category, "0") for uid in "abc"]
    users = [] if category else [("a", 40, None, None, None)]
    tables = write_tables(tmp_path, t_order=orders, t_user=users)
    assert [row.segment for row in buyer_segments(spark, tables).collect()] == [0, 0, 0]
    scores = repeat_purchase_scores(spark, tables).collect()
    assert [0 < row.score < 1 for row in scores] == [True] * 3
    estimates_df = buyer_age_estimates(spark, tables)
    assert estimates_df.where(col("estimated_age").between(1, 120)).count() == 3
    assert category_recommendations(spark, tables).isEmpty()
