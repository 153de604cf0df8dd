"""Copy the shop's tables with deleted users' data erased, and write an erasure audit table.

Malformed rows can also identify users, so lines and messages are matched on their first field even
if every other job would reject them. Deletion records (tombstones) are retained as evidence and to
prevent late-arriving updates from restoring a deleted user.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    lit,
    size,
    split,
    substring_index,
    when,
)

from tallyhouse.operators.cells import COLUMN_FAMILY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.scratch import materialize, new_scratch_path, short_lived_steps
from tallyhouse.sinks.folders import appearing_whole
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import UPDATE_SORT_COLUMNS

LINE_TABLES = ("user_lines", "order_lines", "click_lines")
TOPIC_TABLES = ("click_topic", "order_topic")
PII_TABLES = (
    "user_updates",
    "t_user",
    "t_order",
    *LINE_TABLES,
    *TOPIC_TABLES,
    "stored_cells",
)

ERASURE_AUDIT_TABLE = "erasure_account"
ERASURE_AUDIT_SCHEMA = (
    "table_name string, rows_erased bigint, rows_kept bigint, users_erased bigint"
)

# Matches the date that follows the uid in a row key.
_ROWKEY_DATE_PATTERN = "-[0-9]{4}-[0-9]{2}-[0-9]{2}"


def find_deleted_users(updates: DataFrame) -> DataFrame:
    """Return the ``uid`` of each user whose latest update is a deletion."""
    return (
        last_per_group(updates, ["uid"], UPDATE_SORT_COLUMNS)
        .filter("is_deleted")
        .select("uid")
    )


def erase_users(
    tables: Mapping[str, DataFrame], users: DataFrame, output_dir: str
) -> DataFrame:
    """Write any subset of ``PII_TABLES`` to a new directory, excluding rows that reference ``users``.

    All tables and the audit table are committed atomically. Returns the audit table, which counts
    the rows kept, rows erased and distinct users erased per table.
    """
    spark = users.sparkSession
    with appearing_whole(spark, output_dir) as staging_dir, short_lived_steps():
        uids_to_erase = materialize(users.select(col("uid").alias("_named")).distinct())
        audit_records = []
        for name, df in tables.items():
            retained, matched_uids = _erase_rows(name, df, uids_to_erase)
            retained.select(df.columns).write.parquet(table_path(staging_dir, name))
            written = spark.read.schema(df.schema).parquet(
                table_path(staging_dir, name)
            )
            audit_records.append(_build_audit_record(name, df, written, matched_uids))
        reduce(DataFrame.union, audit_records).write.parquet(
            table_path(staging_dir, ERASURE_AUDIT_TABLE)
        )
    return spark.read.schema(ERASURE_AUDIT_SCHEMA).parquet(
        table_path(output_dir, ERASURE_AUDIT_TABLE)
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy all PII tables to ``output_dir`` without deleted users and return the audit table."""
    tables = {name: read_table(spark, data_dir, name) for name in PII_TABLES}
    deleted_users = find_deleted_users(tables["user_updates"])
    return erase_users(
        tables, deleted_users, output_dir or new_scratch_path(spark, "erased")
    )


def _erase_rows(
    table_name: str, df: DataFrame, uids_to_erase: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the retained rows and the uids matched in the erased rows."""
    if table_name == "stored_cells":
        return _erase_cells(df, uids_to_erase)
    retained = df
    uid_exprs = _get_uid_expressions(table_name)
    for uid_expr in uid_exprs:
        retained = lookup_join(
            retained.withColumn("_named", uid_expr),
            uids_to_erase,
            ["_named"],
            "left_anti",
        )
    referenced_uids = df.select(explode(array(uid_exprs)).alias("_named"))
    return retained, lookup_join(
        referenced_uids, uids_to_erase, ["_named"], "left_semi"
    )


def _erase_cells(
    cells: DataFrame, uids_to_erase: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop all cells of a row if its key or any version of its uid cell references an erased user."""
    key_parts = split("rowkey", _ROWKEY_DATE_PATTERN, 2)
    is_uid_cell = (col("col_family") == COLUMN_FAMILY) & (col("qualifier") == "uid")
    uid_from_key = when(size(key_parts) == 2, key_parts[0])
    uid_array = array_compact(array(uid_from_key, when(is_uid_cell, col("cell_value"))))
    referenced_uids = cells.select("rowkey", explode(uid_array).alias("_named"))
    matched_uids = materialize(
        lookup_join(referenced_uids, uids_to_erase, ["_named"], "left_semi").distinct()
    )
    return (
        lookup_join(cells, matched_uids.select("rowkey"), ["rowkey"], "left_anti"),
        matched_uids,
    )


def _get_uid_expressions(table_name: str) -> list[Column]:
    """Return the column expressions that extract uids from a row of the given table."""
    return {
        "user_updates": [when(~col("is_deleted"), col("uid"))],
        "t_user": [col("uid")],
        "t_order": [col("uid")],
        **dict.fromkeys(LINE_TABLES, [_extract_first_field("line_text")]),
        "click_topic": [col("msg_key")],
        "order_topic": [col("msg_key"), _extract_first_field("msg_value")],
    }[table_name]


def _extract_first_field(col_name: str) -> Column:
    return substring_index(substring_index(col_name, ",", 1), "\t", 1)


def _build_audit_record(
    table_name: str, source: DataFrame, written: DataFrame, matched_uids: DataFrame
) -> DataFrame:
    num_retained = written.count()
    return matched_uids.select(
        lit(table_name).alias("table_name"),
        lit(source.count() - num_retained).cast("bigint").alias("rows_erased"),
        lit(num_retained).cast("bigint").alias("rows_kept"),
        count_distinct("_named").alias("users_erased"),
    )
