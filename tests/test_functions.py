"""Tests for strict parsers, timezone-naive arithmetic and key formats. Malformed text is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import keys, text, times
from tests.shops import create_df


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    values_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    input_df = values_df.withColumns({"uid": lit("u"), "buy_time": lit("t")})
    return dict(input_df.select("value", column_fn("value")).collect())


def map_to_null(*values) -> dict:
    return dict.fromkeys([*values, None])


PARSING_CASES = {
    text.split_fields: {
        "a,b": ["a", "b"],
        "a,,b,,": ["a", "", "b"],
        ",a, ": ["", "a", " "],
        '"a,b"': ['"a', 'b"'],
        ",,,": [],
        "": [],
        None: None,
    },
    text.money: {
        "+007.5": Decimal("7.50"),
        "-0.05": Decimal("-0.05"),
        "9" * 16: Decimal("9" * 16),
        **map_to_null(
            "", " 1", "1\n", "1.", ".5", "1.234", "1e2", "NaN", "9" * 17, "١"
        ),
    },
    text.large_sum: {"9" * 26: Decimal("9" * 26), **map_to_null("9" * 27, "1e2")},
    text.integer: {
        "-12": -12,
        "+999999999": 999_999_999,
        **map_to_null("1000000000", "1.0", "two"),
    },
    text.real_date: {
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **map_to_null(
            "2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01 00:00:00", "2024-01"
        ),
    },
    text.real_time: {
        "2024-06-01 23:59:59": datetime(2024, 6, 1, 23, 59, 59),
        **map_to_null(
            "2024-06-01 24:00:00",
            "2024-06-01 10:00:60",
            "2024-06-01T10:00:00",
            "2024-06-01",
        ),
    },
    keys.rowkey_number: {
        "u-t-000000012": 12,
        "u-t-1000000000": 10**9,
        **map_to_null("u-t0", "u-t-12", f"u-t-{'1' * 19}"),
    },
    keys.rowkey_agrees: {
        "u-t-000000012": True,
        "u-t999": True,
        "u-t1000": False,
        "u-t-12": False,
        "u-t": False,
        "x-t0": False,
    },
}


@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_valid_formats(spark, reader):
    assert evaluate(spark, reader, PARSING_CASES[reader]) == PARSING_CASES[reader]


def test_split_fields_and_has_fields_agree_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product(", 首", repeat=length)
    ]
    fields_by_line = {
        line: line.rstrip(",").split(",") if line.strip(",") else [] for line in lines
    }
    assert evaluate(spark, text.split_fields, fields_by_line) == fields_by_line
    for min_fields in (1, 2, 5):
        expected = {line: len(fields_by_line[line]) >= min_fields for line in lines}
        assert (
            evaluate(spark, partial(text.has_fields, count=min_fields), expected)
            == expected
        )


def test_row_numbers_are_zero_padded_but_never_truncated(spark):
    cases = {0: "u-t-000000000", 12_345_678_901: "u-t-12345678901"}
    assert evaluate(spark, keys.numbered_rowkey, cases, "bigint") == cases


def test_time_buckets_ignore_session_timezone_and_floor_before_epoch(spark):
    cases = {
        "2024-03-10 02:30:00": "2024-03-10 02:00:00",
        "1969-12-31 23:59:59.5": "1969-12-31 23:00:00",
        "9999-12-31 23:00:00": "9999-12-31 23:00:00",
    }

    def floor_to_hour(col_name):
        return times.time_bucket_start(
            col(col_name).cast("timestamp_ntz"), times.HOUR
        ).cast("string")

    assert evaluate(spark, floor_to_hour, cases) == cases
