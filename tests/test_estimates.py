"""Check sketch estimates against their error bounds and graph scores against brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.plans.audits.topics import approx_heavy_clickers
from tallyhouse.plans.export.key_planning import approx_rowkey_split_points
from tallyhouse.plans.spend.by_age import QUANTILES, approx_amount_quantiles_by_age
from tallyhouse.plans.traffic.attribution import page_removal_attribution
from tallyhouse.plans.traffic.audience import (
    ACTIVE_USER_WINDOW_DAYS,
    approx_rolling_active_users,
)
from tallyhouse.plans.traffic.navigation import page_rank
from tallyhouse.streaming.pages.visitors import stream_approx_page_visitors
from tests.checking import collect_sorted_rows, select
from tests.shops import click, messages, order, write_tables

SESSION_GAP = timedelta(minutes=30)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, sorted_values: list, q: float):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, "the value does not occur"
    assert (
        lower_rank <= (q + 0.005) * len(sorted_values) + 1
        and upper_rank >= (q - 0.005) * len(sorted_values) - 1
    )


def test_approx_page_visitors_within_tolerance(spark, tables):
    exact_counts = select(
        tables, "SELECT pid, count(*), count(DISTINCT uid) FROM page_clicks GROUP BY 1"
    )
    expected = [
        (pid, clicks, pytest.approx(visitors, abs=0.05 * visitors + 2))
        for pid, clicks, visitors in sorted(exact_counts)
    ]
    assert collect_sorted_rows(stream_approx_page_visitors(spark, tables)) == expected


def test_visitor_count_includes_empty_key_and_excludes_null_key(spark, tmp_path):
    tables = write_tables(
        tmp_path, click_topic=messages(click("", "a", 0), click(None, "b", 0))
    )
    assert collect_sorted_rows(stream_approx_page_visitors(spark, tables)) == [
        ("a", 1, 1),
        ("b", 1, 0),
    ]


def test_approx_active_users_within_tolerance(spark, tables):
    clicks = select(tables, "SELECT CAST(click_time AS DATE), uid FROM visitor_clicks")

    def get_expected_active_users(day, window_days):
        count = len(
            {
                uid
                for click_day, uid in clicks
                if 0 <= (day - click_day).days < window_days
            }
        )
        return pytest.approx(count, abs=0.05 * count + 2)

    assert collect_sorted_rows(approx_rolling_active_users(spark, tables)) == [
        (
            day,
            count,
            *[
                get_expected_active_users(day, window_days)
                for window_days in ACTIVE_USER_WINDOW_DAYS
            ],
        )
        for day, count in sorted(Counter(day for day, _ in clicks).items())
    ]


def test_amount_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    query = "SELECT age, list(amount ORDER BY amount) FROM priced_orders GROUP BY age"
    amounts_by_age = dict(select(tables, query))
    actual = collect_sorted_rows(approx_amount_quantiles_by_age(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (age, len(amounts)) for age, amounts in amounts_by_age.items()
    )
    for age, _, *values in actual:
        assert values == sorted(values)
        for value, q in zip(values, QUANTILES.values()):
            assert_is_quantile(value, amounts_by_age[age], q)


def test_finds_all_heavy_hitters(spark, tables):
    key_counts = Counter(
        key for (key,) in select(tables, "SELECT msg_key FROM click_topic")
    )
    del key_counts[None]
    heavy_hitters = [
        (key, count)
        for key, count in key_counts.items()
        if count >= 0.0025 * key_counts.total()
    ]
    assert collect_sorted_rows(approx_heavy_clickers(spark, tables)) == sorted(
        heavy_hitters
    )


def test_split_points_partition_joined_rows_evenly(spark, tables):
    query = "SELECT uid || '-' || buy_time FROM keyed_pairs"
    prefixes = sorted(prefix for (prefix,) in select(tables, query))
    split_points = collect_sorted_rows(approx_rowkey_split_points(spark, tables))
    assert [split_no for split_no, _ in split_points] == list(range(1, 16))
    for split_no, key in split_points:
        assert_is_quantile(key, prefixes, split_no / 16)


def test_page_rank_matches_dense_power_iteration(spark, tables):
    query = "SELECT uid, click_time, partition_id, msg_offset, pid FROM visitor_clicks"
    clicks = sorted(select(tables, query))
    page_index = {pid: i for i, pid in enumerate(sorted({row[-1] for row in clicks}))}
    transitions = np.zeros((len(page_index), len(page_index)))
    for prev, curr in pairwise(clicks):
        if (
            prev[0] == curr[0]
            and curr[1] - prev[1] <= SESSION_GAP
            and prev[-1] != curr[-1]
        ):
            transitions[page_index[prev[-1]], page_index[curr[-1]]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(page_index), 1 / len(page_index))
    for _ in range(20):
        scores = 0.15 / len(page_index) + 0.85 * scores @ transitions
    actual = dict(page_rank(spark, tables).collect())
    assert actual == pytest.approx(dict(zip(page_index, scores)), rel=1e-9)


class TestRemovalAttribution:
    def test_removal_effect_is_share_of_conversions_lost(self, spark, tmp_path):
        # The only converting path includes both a and b. The path through c does not convert.
        tables = write_tables(
            tmp_path,
            click_topic=messages(
                click("1", "a", 0),
                click("1", "b", 9),
                click("2", "b", 0),
                click("3", "c", 0),
            ),
            order_topic=messages(
                order("1", 90, 20), order("3", 7, 1801), order(None, 1)
            ),
        )
        assert collect_sorted_rows(page_removal_attribution(spark, tables)) == [
            (None, None, None, None, None, 8),
            ("a", 1, 1.0, 1.0, 0.5, 45),
            ("b", 2, 0.5, 1.0, 0.5, 45),
            ("c", 1, 0, 0, 0, 0),
        ]

    def test_repeated_page_counts_once_per_path(self, spark, tmp_path):
        bounces = [click(str(uid), "a", 0) for uid in range(9)]
        repeat_clicks = [click("u", "ab"[second % 2], second) for second in range(20)]
        messages_by_topic = {
            "click_topic": messages(*bounces, *repeat_clicks),
            "order_topic": messages(order("u", "-0.05", 30)),
        }
        assert collect_sorted_rows(
            page_removal_attribution(spark, write_tables(tmp_path, **messages_by_topic))
        ) == [
            ("a", 10, 0.1, 1.0, 0.5, Decimal("-0.02")),
            ("b", 1, 1.0, 1.0, 0.5, Decimal("-0.03")),
        ]

    def test_effects_match_brute_force_and_total_spend_is_preserved(
        self, spark, tables
    ):
        events = select(
            tables,
            "SELECT uid, click_time, false, partition_id, msg_offset, pid FROM visitor_clicks "
            "UNION ALL SELECT uid, arrived_at, true, partition_id, msg_offset, NULL "
            "FROM placed_orders WHERE uid IS NOT NULL",
        )
        paths, prev_event = [], None
        for event in sorted(events):
            same_session = (
                prev_event
                and prev_event[0] == event[0]
                and event[1] - prev_event[1] <= SESSION_GAP
            )
            if not same_session or prev_event[2]:
                paths.append([])
            paths[-1].append(event[-1])
            prev_event = event
        path_counts = Counter(pid for path in paths for pid in set(path) - {None})
        converting_paths = [
            path for path in paths if len(path) > 1 and path[-1] is None
        ]
        expected_effects = {
            pid: 1
            - sum(pid not in path for path in converting_paths) / len(converting_paths)
            for pid in path_counts
        }

        actual = page_removal_attribution(spark, tables).collect()
        page_rows = [row for row in actual if row.pid is not None]
        assert {row.pid: row.paths for row in page_rows} == path_counts
        assert {row.pid: row.removal_effect for row in page_rows} == pytest.approx(
            expected_effects
        )
        attributed_spend = float(sum(row.attributed_amount for row in page_rows))
        assert all(
            float(row.attributed_amount)
            == pytest.approx(attributed_spend * row.spend_share, rel=1e-9, abs=0.01)
            for row in page_rows
        )
        [(total_spend,)] = select(tables, "SELECT sum(amount) FROM placed_orders")
        assert sum(row.attributed_amount for row in actual) == total_spend
