"""Helpers for comparing a job's output with the result of its SQL definition in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import get_sql_definition, with_shared_ctes

_STRING_LIST_TYPE = pa.list_(pa.string())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def compute_expected_result(job, data_dir: str) -> pa.Table:
    return run_sql(data_dir, get_sql_definition(job))


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the tables and shared CTEs, and return its rows as tuples."""
    return _to_tuples(run_sql(data_dir, with_shared_ctes(query)))


def assert_same_rows(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual_table = actual_df.toArrow()
    assert _normalize_schema(actual_table) == _normalize_schema(expected_table)
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_approx_equal, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(map(repr, actual_rows)) - Counter(map(repr, expected_rows))
    missing = Counter(map(repr, expected_rows)) - Counter(map(repr, actual_rows))
    raise AssertionError(
        f"{len(actual_rows)} rows against {len(expected_rows)} expected; "
        f"surplus {list(unexpected)[:3]}; missing {list(missing)[:3]}"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, _STRING_LIST_TYPE if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = _to_tuples(table)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return left == right or all(
        math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right)
    )
