"""Tests for erasing deleted users' data. Users and malformed rows are synthetic."""

import json

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.cli import main
from tallyhouse.plans.privacy.erasure import erase_deleted_users, erase_users
from tallyhouse.sources.tables import read_table
from tests.checking import collect_sorted_rows
from tests.shops import at, create_df, messages, write_tables


def update(update_id, uid, seconds, is_deleted):
    return update_id, uid, at(seconds), is_deleted, None, None, None, None


RETAINED_ROWS = {
    "user_updates": [
        update(1, "x", 9, True),
        update(3, "y", 0, True),
        update(4, "y", 0, False),
    ],
    "t_user": [(uid, 30, "F", None, None) for uid in (None, "X", "x ", "y", "y")],
    "click_lines": [("a", 3, "y,x"), ("a", 4, "")],
    "order_topic": messages((None, None, 0), ("y", "y,x,0", 0)),
    "stored_cells": [
        ("x", "cf2", "uid", "x", at(0)),
        ("x-1-2024-01-03-000000001", "cf1", "sex", "x", at(0)),
    ],
}
ERASED_ROWS = {
    "user_updates": [update(2, "x", 0, False)],
    "t_user": [("x", 30, "F", None, None)] * 2,
    "click_lines": [("a", 1, "x\tb,c"), ("a", 2, "x")],
    "order_topic": messages(("x", None, 0), ("y", "x,1,0", 0), first_offset=2),
    "stored_cells": [
        ("x-2024-01-037", "cf2", "note", "", at(0)),
        ("y-2024-01-03-000000002", "cf1", "uid", "x", at(0)),
        ("y-2024-01-03-000000002", "cf1", "uid", "y", at(1)),
    ],
}


def test_erasure_removes_only_deleted_users_and_is_idempotent(spark, tmp_path, capsys):
    tables = write_tables(
        tmp_path / "in",
        **{name: RETAINED_ROWS[name] + ERASED_ROWS[name] for name in ERASED_ROWS},
    )
    main(["erase", "--data", tables, "--output", f"{tmp_path}/out"])
    report = [
        tuple(entry.values()) for entry in json.loads(capsys.readouterr().out)["tables"]
    ]
    for name, rows in RETAINED_ROWS.items():
        assert collect_sorted_rows(read_table(spark, f"{tmp_path}/out", name)) == rows
        assert (name, len(ERASED_ROWS[name]), len(rows), 1) in report
    rerun_report = collect_sorted_rows(erase_deleted_users(spark, f"{tmp_path}/out"))
    assert rerun_report == [
        (name, 0, retained_count, 0) for name, _, retained_count, _ in report
    ]


def test_failure_in_later_table_leaves_no_partial_output(spark, tmp_path, odd_tables):
    users, orders = (
        read_table(spark, odd_tables, name) for name in ("t_user", "t_order")
    )
    failing_orders = orders.withColumn("qty", raise_error("bad disk").cast("string"))
    deleted_users = create_df(spark, "uid string", [("0",)])
    with pytest.raises(Exception, match="bad disk"):
        erase_users(
            {"t_user": users, "t_order": failing_orders},
            deleted_users,
            f"{tmp_path}/out",
        )
    assert list(tmp_path.iterdir()) == []
