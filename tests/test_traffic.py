"""Test traffic reports on synthetic clicks, using boundary cases and a brute-force reference."""

import random
from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import pytest

from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.plans.traffic import audience
from tallyhouse.plans.traffic.anomalies import detect_hourly_anomalies
from tallyhouse.plans.traffic.attribution import attribute_spend_to_last_click
from tallyhouse.plans.traffic.audience import build_user_profiles
from tallyhouse.plans.traffic.funnel import count_funnel_users
from tallyhouse.sources.messages import (
    labelled,
    placed_orders,
    build_event_timeline,
    visitor_clicks,
)
from tallyhouse.sources.tables import MESSAGES_SCHEMA, ORDERS_SCHEMA, USERS_SCHEMA
from tests.checking import collect_sorted_rows
from tests.running import count_shuffled_rows
from tests.shops import at, click, create_df, messages, order

BUYS = "buys"


def compute_funnel(spark, events, pages, window):
    """Return sorted funnel counts for ``(uid, page or BUYS, seconds)`` events."""
    clicks = messages(*[click(*event) for event in events if event[1] != BUYS])
    orders = messages(
        *[order(uid, 1, time) for uid, action, time in events if action == BUYS]
    )
    messages_df = labelled(
        create_df(spark, MESSAGES_SCHEMA, clicks),
        create_df(spark, MESSAGES_SCHEMA, orders),
    )
    return collect_sorted_rows(
        count_funnel_users(build_event_timeline(messages_df), pages, window)
    )


def compute_funnel_brute_force(events, pages, window):
    stages = [*pages, BUYS]
    users_by_day_stage = defaultdict(set)
    for uid in {event[0] for event in events} - {None}:
        stage_times = [
            [time for *event_key, time in events if event_key == [uid, stage]]
            for stage in stages
        ]
        for depth in range(1, len(stages) + 1):
            for path in product(*stage_times[:depth]):
                if (
                    all(a < b for a, b in pairwise(path))
                    and path[-1] - path[0] <= window
                ):
                    users_by_day_stage[at(path[0]).date(), depth].add(uid)
    days = sorted({day for day, _ in users_by_day_stage})
    return [
        (day, depth, len(users_by_day_stage[day, depth]))
        for day in days
        for depth in range(1, len(stages) + 1)
    ]


@pytest.mark.parametrize(
    "pages, window", [("abc", 6), ("aab", 3 * DAY), ("a", 0), ("", 5)]
)
def test_funnel_matches_brute_force(spark, like_a_cluster, pages, window):
    rng, events = random.Random(0), []
    for _ in range(600):
        action = rng.choice([*"abcd", BUYS])
        near_midnight = rng.randrange(3) * DAY + rng.randrange(-6, 6)
        fraction = rng.choice([0, 0.5]) if action == BUYS else 0
        events.append(
            (rng.choice([*"0123456789", None]), action, near_midnight + fraction)
        )
    expected = compute_funnel_brute_force(events, pages, window)
    assert compute_funnel(spark, events, list(pages), window) == expected


def test_funnel_window_excludes_start_and_includes_end(spark):
    delays = {
        "at once": 0,
        "just after": 0.000001,
        "in time": 60,
        "too late": 60.000001,
    }
    clicks = [(uid, "a", -1) for uid in delays]
    orders = [(uid, BUYS, delay - 1) for uid, delay in delays.items()]
    day = date(2024, 5, 31)
    assert compute_funnel(spark, clicks + orders, ["a"], 60) == [
        (day, 1, 4),
        (day, 2, 2),
    ]


def test_detects_spikes_and_drops_excluding_first_week_and_last_hour(spark):
    clicks_by_hour = {
        "edges": {0: 1, 168: 50, 169: 6, 170: 5, 171: 50},
        "outage": {1 + 24 * day: 6 + day for day in range(4)},
        "rarely busy": {1 + 24 * day: 50 for day in range(3)},
        "steady": {1 + 24 * day: 20 for day in range(8)},
    }
    clicks = [
        click(None, page, hour * HOUR + second)
        for page, hourly_counts in clicks_by_hour.items()
        for hour, count in hourly_counts.items()
        for second in range(count)
    ]
    assert collect_sorted_rows(
        detect_hourly_anomalies(
            create_df(spark, MESSAGES_SCHEMA, messages(*clicks)), 2, 5
        )
    ) == [
        ("edges", at(169 * HOUR), 6, 0, "spike"),
        ("outage", at(169 * HOUR), 0, 6, "drop"),
    ]


def compute_spend_by_page(spark, clicks, orders):
    clicks, orders = (
        create_df(spark, MESSAGES_SCHEMA, messages(*records))
        for records in (clicks, orders)
    )
    return attribute_spend_to_last_click(visitor_clicks(clicks), placed_orders(orders))


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_last_click_attribution_handles_ties_duplicates_and_nulls(
    spark, request, with_hot_keys
):
    if with_hot_keys:
        request.getfixturevalue("like_a_cluster")
    # The malformed messages are synthetic.
    malformed = [("u", None, 1), ("u", "never,p", 1)]
    clicks = [click("u", page, 0) for page in "cbbd"]
    clicks += [
        click("u", "a", -1),
        click("u", "", 1),
        click(None, "n", 0),
        click("", "e", 0),
    ]
    orders = [order("u", 1, time) for time in (-2, -0.5, 0, 0, DAY, DAY + 0.000001)]
    orders += [order(None, 10), order("", 100), order("stranger", 1000)]
    assert collect_sorted_rows(
        compute_spend_by_page(spark, clicks + malformed, orders + malformed)
    ) == [
        (None, 4, 1012),
        ("a", 1, 1),
        ("b", 3, 3),
        ("e", 1, 100),
    ]


def test_attribution_shuffles_clicks_once_and_preaggregates_hot_keys(
    spark, like_a_cluster
):
    regular_clicks = [
        click(str(uid), "p", day * DAY) for uid in range(100) for day in range(20)
    ]
    hot_key_clicks = [click("robot", "q", 0)] * 1000
    spend_df = compute_spend_by_page(
        spark, regular_clicks + hot_key_clicks, [order("1", 5), order("robot", 7)]
    )
    assert count_shuffled_rows(spend_df) < 1.1 * len(regular_clicks)
    assert collect_sorted_rows(spend_df) == [("p", 1, 5), ("q", 1, 7)]


def profiles(spark, users, orders, clicks):
    """Build profiles from ``(uid, age)`` users, ``(uid, price, cate_id)`` orders and click messages."""
    users = [(uid, age, "F", "2024-01-03", "5") for uid, age in users]
    orders = [
        (uid, "2024-06-01", price, "1", cate_id, "0") for uid, price, cate_id in orders
    ]
    clicks = visitor_clicks(create_df(spark, MESSAGES_SCHEMA, messages(*clicks)))
    return build_user_profiles(
        create_df(spark, USERS_SCHEMA, users),
        create_df(spark, ORDERS_SCHEMA, orders),
        clicks,
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_profiles_count_duplicates_and_ignore_nulls_regardless_of_skew(
    spark, like_a_cluster, copies
):
    # The malformed prices and messages are synthetic.
    users = [("u", 40), ("u", 30), ("u", 30), ("u", None), ("idle", None), (None, 20)]
    orders = [("u", "1", "c"), ("u", "2", ""), ("u", "4", None), ("u", "much", "d")]
    orders += [("buyer", "5", None), ("unpriced", None, "c"), (None, "8", "c")]
    clicks = [
        click("u", "p", 1),
        click("u", "p", 3),
        click("u", "P", 2),
        click("u", "", 9),
    ]
    clicks += [("u", None, 9), click("", "p", 4), click(None, "p", 5)]
    assert collect_sorted_rows(
        profiles(spark, users, orders * copies, clicks * copies)
    ) == [
        ("", False, 0, copies, 1, at(4), 0, 0, 0),
        ("buyer", False, 0, 0, 0, None, copies, 0, 5 * copies),
        ("idle", True, 0, 0, 0, None, 0, 0, 0),
        ("u", True, 30, 3 * copies, 2, at(3), 3 * copies, 2, 7 * copies),
    ]


def test_profiles_aggregate_pages_and_categories_before_shuffle_for_non_hot_keys(
    spark, like_a_cluster
):
    pairs = [(str(uid), str(item)) for uid in range(100) for item in range(40)]
    orders = [(uid, "1", item) for uid, item in pairs]
    profiles_df = profiles(
        spark, [("0", 30)], orders, [click(uid, item, 0) for uid, item in pairs]
    )
    assert count_shuffled_rows(profiles_df) < len(pairs) / 4


def test_profile_write_uses_sort_aggregate_and_restores_session_config(
    spark, odd_tables, monkeypatch, capsys
):
    monkeypatch.setattr(audience, "write_new", lambda df, _: df.explain())
    audience.user_activity_profile(spark, odd_tables)
    plan = capsys.readouterr().out
    assert (
        "SortAggregate" in plan
        and "ObjectHashAggregate" not in plan
        and "Join" not in plan
    )
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"
