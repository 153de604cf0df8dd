"""Export user orders as sorted cell files for bulk loading into a wide-column store.

Keys and values are UTF-8 bytes. Read in file name order, the output is globally sorted by row key,
column family and qualifier, and no row spans two files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.keys import ROW_NUMBER_DIGITS
from tallyhouse.operators.cells import CELL_COLUMNS, to_sorted_cells
from tallyhouse.plans.export.pairs import (
    KeyedUserOrders,
    join_users_to_orders,
    with_rowkeys,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import require_path_absent, write_new
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sources.feeds import ORDER_FEED, USER_FEED
from tallyhouse.sources.tables import read_tables


def export_files(
    user_lines: DataFrame,
    order_lines: DataFrame,
    output_path: str,
    quarantine: Quarantine,
    digits: int = ROW_NUMBER_DIGITS,
) -> KeyedUserOrders:
    """Export user and order lines as cell files in a new directory, preserving raw field values."""
    require_path_absent(user_lines.sparkSession, output_path)
    rejected = USER_FEED.rejected(user_lines).unionByName(
        ORDER_FEED.rejected(order_lines)
    )
    quarantine.keep("lines", rejected)
    users = USER_FEED.records(user_lines).withColumnRenamed("limit", "user_limit")
    keyed = with_rowkeys(
        join_users_to_orders(users, ORDER_FEED.records(order_lines)), digits=digits
    )
    # Row key order differs from row number order: uid "1" is numbered before "1 2", whose keys
    # sort before "1-".
    write_new(_cast_cell_columns(to_sorted_cells(keyed.rows), "binary"), output_path)
    return keyed


def read_cell_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported cell files and decode their columns as strings."""
    schema = ", ".join(f"{name} binary" for name in CELL_COLUMNS)
    return _cast_cell_columns(spark.read.schema(schema).parquet(path), "string")


def user_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order files joined with user details, as sorted cells with unique row keys."""
    scratch_dir = new_scratch_path(spark, "export")
    lines = read_tables(spark, data_dir, "user_lines", "order_lines")
    export_files(
        *lines, f"{scratch_dir}/cells", Quarantine(spark, f"{scratch_dir}/quarantine")
    )
    return read_cell_files(spark, f"{scratch_dir}/cells")


def _cast_cell_columns(cells: DataFrame, data_type: str) -> DataFrame:
    return cells.select([col(name).cast(data_type) for name in CELL_COLUMNS])
