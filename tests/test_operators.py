"""Tests for operator correctness against brute-force results, and for skew handling."""

import random
from collections import Counter
from itertools import accumulate, chain, combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lag, struct, when, xxhash64

from tallyhouse.functions.times import integer_divide
from tallyhouse.operators import sequences, skew
from tallyhouse.operators.distinct import distinct_subtotals
from tallyhouse.operators.itemsets import frequent_sets
from tallyhouse.operators.joins import lookup_join, many_to_many_join, prefilter_by_keys
from tallyhouse.operators.look_back import tick, with_recent_clicks
from tallyhouse.operators.markov import propagate
from tallyhouse.operators.numbering import (
    number_rows,
    build_rank_summary,
    sort_balanced,
    weighted_split_points,
)
from tallyhouse.operators.runs import merge_runs, build_partial_runs
from tallyhouse.operators.sequences import (
    time_buckets,
    with_previous,
    with_running_aggregates,
)
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.skew import estimate_salt_buckets, build_hot_key_condition
from tallyhouse.scratch import materialize
from tests.checking import collect_sorted_rows
from tests.shops import at, create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def create_skewed_df(spark, hot_key):
    """Create 60,000 rows in 16 partitions, with a third of them set to the hot key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    return spark.range(60_000, numPartitions=16).select(key.alias("key"))


def get_max_task_share(materialized_df) -> float:
    """Return the largest fraction of rows written by a single task."""
    sizes = [
        size for _, size in materialized_df.groupBy(input_file_name()).count().collect()
    ]
    return max(sizes) / sum(sizes)


class TestLookup:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, spark, how):
        df = create_skewed_df(spark, 7)
        lookup_df = create_df(
            spark,
            "key bigint, name string",
            [(7, "a"), (7, "b"), (8, "c"), (None, "d")],
        )
        assert collect_sorted_rows(
            lookup_join(df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))

    @pytest.mark.parametrize("hot_key", [7, None])
    def test_distributes_duplicate_rows_across_tasks(self, spark, hot_key):
        df = create_skewed_df(spark, hot_key)
        lookup_df = spark.range(1000).toDF("key").groupBy("key").count()
        assert get_max_task_share(materialize(df.join(lookup_df, "key", "left"))) > 0.33
        assert (
            get_max_task_share(materialize(lookup_join(df, lookup_df, ["key"]))) < 0.25
        )

    def test_detects_no_hot_keys_in_uniform_data(self, spark):
        assert estimate_salt_buckets(spark.range(60_000), xxhash64("id")) == {}

    def test_estimates_salt_buckets_from_small_sample(self, spark, monkeypatch):
        with monkeypatch.context() as patch:
            patch.setattr(skew, "SAMPLE_FRACTION", 0.02)
            assert estimate_salt_buckets(create_skewed_df(spark, 7), col("key")) == {
                7: pytest.approx(11, abs=1)
            }

    def test_prefilters_lookup_table_only_for_small_key_sets(self, spark, settings):
        lookup_df = spark.range(1000)
        settings("spark.sql.autoBroadcastJoinThreshold", "1k")
        assert collect_sorted_rows(
            prefilter_by_keys(lookup_df, spark.range(2), ["id"])
        ) == [(0,), (1,)]
        assert prefilter_by_keys(lookup_df, spark.range(500), ["id"]) is lookup_df

    def test_broadcasts_only_within_the_size_limit(self, spark, settings):
        settings("spark.sql.autoBroadcastJoinThreshold", "1k")
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))

    def test_rejects_joins_that_would_duplicate_unmatched_lookup_rows(self, spark):
        with pytest.raises(ValueError):
            lookup_join(spark.range(1), spark.range(1), ["id"], "full")


class TestManyToMany:
    def test_hot_key_on_both_sides_emits_each_pair_once(self, spark):
        left = spark.range(300, numPartitions=3).selectExpr(
            "least(id % 30, 20) AS key", "id AS a"
        )
        right = spark.range(90, numPartitions=3).selectExpr(
            "least(id % 31, 20) AS key", "id AS b"
        )
        assert collect_sorted_rows(
            many_to_many_join(left, right, ["key"])
        ) == collect_sorted_rows(left.join(right, "key"))

    def test_distributes_right_side_hot_key_across_tasks(self, spark):
        joined_df = many_to_many_join(
            spark.range(1000).toDF("key"), create_skewed_df(spark, 7), ["key"]
        )
        assert get_max_task_share(materialize(joined_df)) < 0.25


class TestNumbering:
    def test_aqe_does_not_coalesce_hot_key_partitions(self, spark, settings):
        settings("spark.sql.adaptive.coalescePartitions.enabled", True)
        assert (
            get_max_task_share(
                materialize(sort_balanced(create_skewed_df(spark, 7), ["key"]))
            )
            < 0.25
        )

    def test_numbers_rows_consecutively_in_sort_order_and_distributes_duplicates(
        self, spark
    ):
        df = create_skewed_df(spark, None)
        numbered_df, count = number_rows(df, ["key"], "number", start=5)
        expected = [
            (number, key)
            for number, (key,) in enumerate(collect_sorted_rows(df), start=5)
        ]
        assert (collect_sorted_rows(numbered_df.select("number", "key")), count) == (
            expected,
            60_000,
        )
        assert get_max_task_share(numbered_df) < 0.25

    @pytest.mark.parametrize("pieces", [2, 16, 100])
    def test_split_points_are_exact_weighted_quantiles(self, spark, pieces):
        weights = [(f"k{i}", 500 if i == 33 else i % 7 + 1) for i in range(200)]
        expanded_keys = sorted(key for key, weight in weights for _ in range(weight))
        expected = [
            (
                split_index,
                expanded_keys[-(-len(expanded_keys) * split_index // pieces) - 1],
            )
            for split_index in range(1, pieces)
        ]
        df = create_df(spark, "key string, weight bigint", weights)
        assert (
            collect_sorted_rows(weighted_split_points(df, "key", "weight", pieces))
            == expected
        )

    def test_rank_summary_has_bounded_size_and_rank_error(self, spark):
        key, weight = (
            "if(id % 3 = 0, 7, hash(id)) AS key",
            "if(id % 997 = 0, 40, 1) AS weight",
        )
        df = spark.range(60_000, numPartitions=4).selectExpr(key, weight)
        summary = collect_sorted_rows(
            build_rank_summary(df, "key", "weight", accuracy=64)
        )
        weight_deltas = Counter(dict(summary))
        total_weight = 0
        for key, weight in df.collect():
            weight_deltas[key] -= weight
            total_weight += weight
        rank_errors = accumulate(weight_deltas[key] for key in sorted(weight_deltas))
        assert (
            len(summary) < 2500 and max(map(abs, rank_errors)) <= total_weight * 2 / 64
        )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
class TestSequences:
    @pytest.fixture
    def events(self, spark):
        choice = random.Random(1).choice
        rows = [
            (choice(["a", "a", "b", None]), step, choice([1, -2, 5, None]))
            for step in range(200)
        ]
        return create_df(spark, "key string, step bigint, value bigint", rows)

    def test_running_aggregates_match_window_aggregates(self, events, block_size):
        window = Window.partitionBy("key").orderBy("step")
        value = col("value")
        buckets = [integer_divide("step", 50), integer_divide("step", block_size)]
        actual_df = with_running_aggregates(
            events, ["key"], ["step"], buckets, s=(F.sum, value), m=(F.min, value)
        )
        expected_df = events.select(
            "*", F.sum(value).over(window), F.min(value).over(window)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    def test_previous_values_match_window_lag(self, events, block_size):
        window = Window.partitionBy("key").orderBy("step")
        buckets = [integer_divide("step", block_size), integer_divide("step", 3)]
        lagged_df = with_previous(events, ["key"], ["step"], buckets, ["value"])
        assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
            events.select("*", lag("value").over(window))
        )


def test_distributes_hot_key_with_identical_timestamps_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "NUMBERS_PER_BLOCK", 500)
    events = spark.range(-30_000, 30_000, numPartitions=16).selectExpr(
        "id",
        "if(id % 3 = 0, 7, id % 1000) AS key",
        "TIMESTAMP_NTZ '2024-06-01' + if(id % 3 = 0, 0, id % 7001) * INTERVAL '0.7' SECOND AS at",
    )
    order_cols = ["at", "id"]
    lagged_df = materialize(
        with_previous(events, ["key"], order_cols, time_buckets(order_cols), ["id"])
    )
    window = Window.partitionBy("key").orderBy(order_cols)
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        events.select("*", lag("id").over(window))
    )
    assert get_max_task_share(lagged_df) < 0.25


@pytest.mark.parametrize("hot", [None, [], ["a", "c"]])
@pytest.mark.parametrize("slot", [10, 25, 1000])
def test_recent_clicks_match_range_join(spark, slot, hot):
    rng = random.Random(2)
    clicks = [
        (rng.choice("ab"), rng.randrange(200), rng.choice("xyz")) for _ in range(80)
    ]
    events = [(uid, i / 2) for uid in "abc" for i in range(440)]

    def compute_expected_row(uid, time):
        matches = [
            (-click_time, pid)
            for click_uid, click_time, pid in clicks
            if click_uid == uid and 0 <= time - click_time <= 10
        ]
        last_click = (
            (at(-min(matches)[0]), min(matches)[1]) if matches else (None, None)
        )
        return uid, at(time), len(matches), *last_click

    actual_df = with_recent_clicks(
        create_df(
            spark, "uid string, at timestamp_ntz", [(uid, at(t)) for uid, t in events]
        ).select("*", tick("at").alias("tick")),
        create_df(
            spark,
            "uid string, click_time timestamp_ntz, pid string",
            [(uid, at(time), pid) for uid, time, pid in clicks],
        ),
        ["uid"],
        reach=10,
        slot=slot,
        hot_keys=None if hot is None else col("uid").isin(hot),
    )
    assert collect_sorted_rows(actual_df.drop("tick")) == [
        compute_expected_row(*event) for event in events
    ]


@pytest.mark.parametrize("hot_uid", ["guest", None])
def test_recent_clicks_distributes_hot_key_across_tasks(spark, like_a_cluster, hot_uid):
    rows = [
        (hot_uid if second % 2 else str(second), at(second), "p")
        for second in range(2000)
    ]
    clicks = create_df(spark, "uid string, click_time timestamp_ntz, pid string", rows)
    events = clicks.select("uid", tick("click_time").alias("tick"))
    is_hot_key = build_hot_key_condition(clicks, ["uid"])
    actual_df = with_recent_clicks(
        events, clicks, ["uid"], reach=10, slot=10, hot_keys=is_hot_key
    )
    assert get_max_task_share(materialize(actual_df)) < 0.25


def test_distinct_subtotals_splits_only_hot_keys_into_buckets(spark, like_a_cluster):
    values = [*range(1000), *range(500), None]
    df = create_df(
        spark, "key string, value int", [*(("hot", v) for v in values), *[("k", 1)] * 2]
    )
    is_hot_key = build_hot_key_condition(df, ["key"])
    *hot_key_rows, regular_key_row = collect_sorted_rows(
        distinct_subtotals(df, ["key"], "value", is_hot_key, F.count("*"))
    )
    _, row_counts, distinct_counts = zip(*hot_key_rows)
    assert regular_key_row == ("k", 2, 1)
    assert (len(hot_key_rows), sum(row_counts), sum(distinct_counts)) == (8, 1501, 1000)
    assert max(distinct_counts) < 250


def test_merges_independently_computed_runs(spark):
    def build_runs(*seconds):
        events = create_df(
            spark, "key string, at timestamp_ntz", [("k", at(s)) for s in seconds]
        )
        return merge_runs(
            build_partial_runs(events, ["key"], struct("at"), gap=10), ["key"], gap=10
        )

    merged_df = merge_runs(
        build_runs(0, 10, 20, 40, 61).unionByName(build_runs(5, 30, 50, 72, 72)),
        ["key"],
        10,
    )
    assert collect_sorted_rows(merged_df.select("first.at", "last.at", "events")) == [
        (at(0), at(50), 7),
        (at(61), at(61), 1),
        (at(72), at(72), 2),
    ]


class TestMarkov:
    @staticmethod
    def graph(spark, matrix, initial_values):
        edges = [
            (int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())
        ]
        values = create_df(
            spark, "node int, value double", list(enumerate(initial_values))
        )
        return values, create_df(spark, "source int, target int, weight double", edges)

    def test_propagation_matches_matrix_power(self, spark):
        matrix = np.random.default_rng(0).dirichlet(np.ones(4), 4)
        initial_values = [1.0, 0.0, 2.0, 0.5]
        values = [
            value
            for _, value in collect_sorted_rows(
                propagate(*self.graph(spark, matrix, initial_values), 3)
            )
        ]
        assert values == pytest.approx(
            initial_values @ np.linalg.matrix_power(matrix, 3)
        )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    probabilities = {
        "a": 0.9,
        "": 0.7,
        "B": 0.7,
        "类": 0.5,
        "e": 0.3,
        "f": 0.1,
        "g": 0.01,
    }
    baskets = [
        sorted(i for i, p in probabilities.items() if rng.random() < p)
        for _ in range(5000)
    ]
    subsets = (combinations(basket, size) for basket in baskets for size in range(1, 8))
    support_counts = Counter(chain.from_iterable(subsets))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = frequent_sets(
        create_df(spark, "holder int, item string", basket_items), len(baskets), 150
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (list(s), count) for s, count in support_counts.items() if count >= 150
    )
