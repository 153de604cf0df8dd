"""Test reading totals from the result table. Malformed input is synthetic."""

import uuid

import pytest
from tallyhouse.plans.totals.stored import decode_totals
from tallyhouse.sources.messages import dead_letters, labelled
from tallyhouse.sources.tables import RESULTS_SCHEMA
from tests.checking import collect_sorted_rows
from tests.shops import click, create_df, messages, order


def deltas(spark, deltas_by_key: dict):
    df = create_df(
        spark,
        "result_key string, delta string",
        [(k, str(v)) for k, v in deltas_by_key.items()],
    )
    return df.selectExpr("result_key", "CAST(delta AS DECIMAL(28, 2))")


def test_decode_totals_filters_by_key(spark):
    stored_df = create_df(
        spark, RESULTS_SCHEMA, [("click+a+b", "2"), ("click+a+b", "x"), ("buy+1", "3")]
    )
    assert collect_sorted_rows(decode_totals(stored_df, "click+a+b")) == [
        ("click+a+b", "click", "a+b", 2, 1, 2)
    ]
