"""Integrity checks and source reconciliation for the wide-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    struct,
    when,
)

from tallyhouse.functions.keys import rowkey_agrees
from tallyhouse.functions.text import TOTAL_TYPE, money, total
from tallyhouse.operators.cells import (
    QUALIFIERS,
    ROW_COLUMNS,
    latest_value,
    is_cell_of,
    to_rows,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables


def find_invalid_rows(cells: DataFrame) -> DataFrame:
    """Find rows with missing fields, unexpected cells or a key that does not match their cells."""
    is_expected = is_cell_of(ROW_COLUMNS)
    unexpected_cell = when(~is_expected, struct("col_family", "qualifier"))
    missing_qualifiers = [
        when(~bool_or(is_cell_of([name])), QUALIFIERS[name])
        for name in sorted(ROW_COLUMNS, key=QUALIFIERS.get)
    ]
    rows = cells.groupBy("rowkey").agg(
        concat_ws(",", *missing_qualifiers).alias("missing_fields"),
        count_distinct(unexpected_cell).alias("foreign_cells"),
        latest_value("uid").alias("uid"),
        latest_value("buy_time").alias("buy_time"),
    )
    check_results = rows.select(
        "rowkey",
        "missing_fields",
        "foreign_cells",
        rowkey_agrees("rowkey").alias("key_matches"),
    )
    return check_results.filter(
        (col("missing_fields") != "") | (col("foreign_cells") > 0) | ~col("key_matches")
    )


def reconcile_with_source(
    users: DataFrame, orders: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the user-days whose stored row counts or amounts differ from a fresh export.

    Only days with stored data are compared; other days are treated as not yet loaded.
    """
    rows = to_rows(cells, ["uid", "buy_time", "price", "discount"])
    stored = materialize(
        _aggregate_by_user_day(rows.dropna(subset=["uid", "buy_time"]), "stored")
    )
    loaded_days = materialize(stored.select("buy_time").distinct())

    amounts = orders.select("uid", "buy_time", "price", "discount")
    order_totals = _aggregate_by_user_day(
        lookup_join(amounts, loaded_days, ["buy_time"], "left_semi"), "source"
    )
    user_row_counts = users.groupBy("uid").agg(count("*").alias("user_rows"))
    source = lookup_join(order_totals, user_row_counts, ["uid"], "inner").select(
        "uid",
        "buy_time",
        (col("source_rows") * col("user_rows")).alias("source_rows"),
        (col("source_amount") * col("user_rows"))
        .cast(TOTAL_TYPE)
        .alias("source_amount"),
    )
    joined = source.join(stored, ["uid", "buy_time"], "full").fillna(0)
    mismatches = joined.filter(
        (col("source_rows") != col("stored_rows"))
        | (col("source_amount") != col("stored_amount"))
    )
    return mismatches.select(
        "uid",
        "buy_time",
        "source_rows",
        "stored_rows",
        "source_amount",
        "stored_amount",
    )


def stored_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows with missing fields, unexpected cells or a mismatched row key."""
    return find_invalid_rows(read_table(spark, data_dir, "stored_cells"))


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user-days whose stored row counts or amounts differ from a fresh export."""
    tables = read_tables(spark, data_dir, "t_user", "t_order", "stored_cells")
    return reconcile_with_source(*tables)


def _aggregate_by_user_day(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy("uid", "buy_time").agg(
        count("*").alias(f"{prefix}_rows"),
        total(money("price") - money("discount")).alias(f"{prefix}_amount"),
    )
