"""Conversions between user-order rows and the cells of the wide-column table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.operators.ranking import last_per_group

# The column family for user orders, and the mapping from column name to qualifier.
COLUMN_FAMILY = "cf1"
QUALIFIERS = {
    "uid": "uid",
    "age": "age",
    "sex": "sex",
    "active_date": "active_date",
    "user_limit": "limit",
    "buy_time": "buy_time",
    "price": "price",
    "qty": "qty",
    "cate_id": "cate_id",
    "discount": "discount",
}
ROW_COLUMNS = tuple(QUALIFIERS)

CELL_KEY = ("rowkey", "col_family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_value")


def is_cell_of(columns: Iterable[str]) -> Column:
    """Return a condition matching cells that store one of the given columns."""
    qualifiers = [QUALIFIERS[name] for name in columns]
    return (col("col_family") == COLUMN_FAMILY) & col("qualifier").isin(qualifiers)


def to_cells(
    df: DataFrame, columns: Iterable[str] = ROW_COLUMNS, *extra_cols: str
) -> DataFrame:
    """Unpivot to one cell per non-null value. Input sorted by ``rowkey`` stays in key order."""
    sorted_columns = sorted((QUALIFIERS[name], name) for name in columns)
    cell_structs = [
        struct(
            lit(qualifier).alias("qualifier"),
            col(name).cast("string").alias("cell_value"),
        )
        for qualifier, name in sorted_columns
    ]
    cells = df.select(
        "rowkey",
        lit(COLUMN_FAMILY).alias("col_family"),
        inline(array(*cell_structs)),
        *extra_cols,
    )
    return cells.filter(col("cell_value").isNotNull())


def to_sorted_cells(df: DataFrame) -> DataFrame:
    """Unpivot to cells in key order, partitioned into disjoint row key ranges.

    Sorting before unpivoting shuffles each key once instead of ten times.
    """
    return to_cells(sort_balanced(df.select("rowkey", *ROW_COLUMNS), ["rowkey"]))


def to_rows(cells: DataFrame, columns: Iterable[str] = ROW_COLUMNS) -> DataFrame:
    """Pivot the latest cell values, as strings, to one row per row key with any of ``columns``."""
    columns = list(columns)
    values = [latest_value(name).alias(name) for name in columns]
    return cells.filter(is_cell_of(columns)).groupBy("rowkey").agg(*values)


def latest_value(column: str) -> Column:
    """Return an aggregate expression for the latest value of ``column`` among a row's cells."""
    return max_by("cell_value", when(is_cell_of([column]), col("written_at")))


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return last_per_group(cells, CELL_KEY, ["written_at"])


def drop_replaced_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Drop cells whose key occurs in ``new_cells``, which must hold only user-order columns.

    The new cells are aggregated into a bitmask, so the join moves one narrow row per row key.
    """
    column_bit = coalesce(
        *[
            when(is_cell_of([name]), 1 << index)
            for index, name in enumerate(ROW_COLUMNS)
        ]
    )
    new_cells = prefilter_by_keys(new_cells.select(*CELL_KEY), cells, ["rowkey"])
    bitmasks = new_cells.groupBy("rowkey").agg(bit_or(column_bit).alias("replaced"))
    is_replaced = zeroifnull(col("replaced").bitwiseAND(column_bit)) != 0
    return (
        lookup_join(cells, bitmasks, ["rowkey"]).filter(~is_replaced).drop("replaced")
    )
