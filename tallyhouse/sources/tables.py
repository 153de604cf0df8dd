"""Readers for the shop's Parquet tables. Explicit schemas avoid a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
MESSAGES_SCHEMA = (
    "msg_key string, msg_value string, partition_id bigint, msg_offset bigint, "
    "arrived_at timestamp_ntz"
)
USERS_SCHEMA = "uid string, age int, sex string, active_date string, user_limit string"
ORDERS_SCHEMA = "uid string, buy_time string, price string, qty string, cate_id string, discount string"
USER_UPDATES_SCHEMA = (
    "update_id bigint, uid string, changed_at timestamp_ntz, is_deleted boolean, "
    "age int, sex string, active_date string, user_limit string"
)
RESULTS_SCHEMA = "result_key string, result_value string"
CELLS_SCHEMA = (
    "rowkey string, col_family string, qualifier string, cell_value string, "
    "written_at timestamp_ntz"
)

SCHEMAS = {
    "user_lines": LINES_SCHEMA,
    "order_lines": LINES_SCHEMA,
    "click_lines": LINES_SCHEMA,
    "click_topic": MESSAGES_SCHEMA,
    "order_topic": MESSAGES_SCHEMA,
    "t_user": USERS_SCHEMA,
    "t_order": ORDERS_SCHEMA,
    "user_updates": USER_UPDATES_SCHEMA,
    "stored_totals": RESULTS_SCHEMA,
    "stored_cells": CELLS_SCHEMA,
}

USER_DETAIL_COLUMNS = ("age", "sex", "active_date", "user_limit")
ORDER_DETAIL_COLUMNS = ("price", "qty", "cate_id", "discount")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``; the table may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
