"""Boundary condition tests for report logic. Malformed messages are synthetic."""

from tallyhouse.plans.audits.topics import compute_click_delays
from tallyhouse.plans.audits.users import find_likely_aliases
from tallyhouse.plans.ingest.user_history import build_user_versions
from tallyhouse.plans.totals.ledger import build_daily_ledger
from tallyhouse.plans.traffic.conversion import (
    aggregate_by_entry_page,
    compute_session_outcomes,
)
from tallyhouse.sources.messages import placed_orders, visitor_clicks
from tallyhouse.sources.tables import (
    MESSAGES_SCHEMA,
    ORDERS_SCHEMA,
    RESULTS_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
)
from tests.checking import collect_sorted_rows
from tests.shops import at, click, create_df, messages, order

SECONDS_PER_DAY = 86400


def topic(spark, *records):
    return create_df(spark, MESSAGES_SCHEMA, messages(*records))


def test_attributes_orders_to_session_between_first_click_and_timeout(spark):
    clicks = topic(
        spark, click("u", "a", 10), click("u", "b", 20), click("u", "b", 5000)
    )
    order_args = [(1, 9.5), (2, 10), (4, 1820), (8, 1820.001)]
    orders = topic(
        spark, *[order("u", *args) for args in order_args], order(None, 16, 10)
    )
    sessions = compute_session_outcomes(visitor_clicks(clicks), placed_orders(orders))
    assert collect_sorted_rows(aggregate_by_entry_page(sessions)) == [
        ("a", 1, 0, 1, 2, 6, 1.0),
        ("b", 1, 1, 0, 0, 0, 0.0),
    ]


def test_user_versions_skip_noop_updates_and_leave_gap_after_delete(spark):
    changes = [
        (1, False, 30),
        (2, False, 99),
        (2, False, 31),
        (3, True, None),
        (4, False, 31),
    ]
    updates = [
        (update_id, "u", at(second), is_deleted, age, None, None, None)
        for update_id, (second, is_deleted, age) in enumerate(changes)
    ]
    users = create_df(spark, USERS_SCHEMA, [("u", 30, None, None, None)])
    versions = build_user_versions(
        users, create_df(spark, USER_UPDATES_SCHEMA, updates * 2)
    )
    assert collect_sorted_rows(
        versions.select("valid_from", "valid_to", "age", "update_id")
    ) == [
        (None, at(2), 30, None),
        (at(2), at(3), 31, 2),
        (at(4), None, 31, 4),
    ]


def test_daily_ledger_running_totals_start_from_stored_total(spark):
    clicks = topic(
        spark,
        click("u", "a", SECONDS_PER_DAY - 1),
        click("u", "a", SECONDS_PER_DAY),
        ("u", "cut off", SECONDS_PER_DAY),
    )
    orders = topic(spark, order("u", 5), order("u", -5), order("v", 2))
    users = create_df(spark, USERS_SCHEMA, [("u", 30, None, None, None)])
    stored_totals = create_df(
        spark, RESULTS_SCHEMA, [("click+a", "40"), ("click+a", "x"), ("click+b", "1")]
    )
    assert collect_sorted_rows(
        build_daily_ledger(clicks, orders, users, stored_totals)
    ) == [
        ("buy+0", at(0).date(), 1, 2, 2),
        ("buy+30", at(0).date(), 2, 0, 0),
        ("click+a", at(0).date(), 1, 1, 41),
        ("click+a", at(SECONDS_PER_DAY).date(), 1, 1, 42),
    ]


def test_click_is_late_only_when_delay_exceeds_threshold(spark):
    clicks = [
        ("u", f"{at(100)},a", 100 + delay) for delay in (-0.001, 0, 10, 10.001, 3601)
    ]
    delays = compute_click_delays(
        topic(spark, *clicks, ("u", "never,a", 0), ("u", "cut off", 0))
    )
    assert collect_sorted_rows(delays) == [(at(0).date(), 6, 1, 1, 2, 1, 1, 1, 0)]


def test_resolves_alias_only_when_exactly_one_user_matches(spark):
    users = [(uid, 30, None, None, None) for uid in ("7", "7", "ab", "AB", "0")]
    orders = [
        (uid, "t", "5", "1", "c", "1") for uid in (" 007", "Ab", "00", "70", "7", None)
    ]
    assert collect_sorted_rows(
        find_likely_aliases(
            create_df(spark, USERS_SCHEMA, users),
            create_df(spark, ORDERS_SCHEMA, orders),
        )
    ) == [
        (" 007", 1, 4, 1, "7", 30),
        ("00", 1, 4, 1, "0", 30),
        ("70", 1, 4, 0, None, None),
        ("Ab", 1, 4, 2, None, None),
    ]
