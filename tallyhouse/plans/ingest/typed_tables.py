"""Typed user and order tables that record each row's source file and line number for lineage.

Lines with too few fields are quarantined. A field that fails to parse becomes null, and the rest
of the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tallyhouse.functions.text import TOTAL_TYPE, integer, money, real_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import require_path_absent, write_new
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.feeds import ORDER_FEED, USER_FEED
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text_files import list_files, read_lines

TYPED_ORDERS_SCHEMA = (
    "file_name string, line_no bigint, uid string, buy_date date, price decimal(18,2), qty int, "
    "cate_id string, discount decimal(18,2), amount decimal(28,2)"
)


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse each accepted user line into a typed row, keeping duplicate lines and uids."""
    return USER_FEED.records(lines).select(
        "file_name",
        "line_no",
        "uid",
        integer("age").alias("age"),
        "sex",
        real_date("active_date").alias("active_date"),
        money("limit").alias("user_limit"),
    )


def typed_orders(lines: DataFrame) -> DataFrame:
    """Parse each accepted order line into a typed row and add ``amount`` (price minus discount)."""
    orders = ORDER_FEED.records(lines).select(
        "file_name",
        "line_no",
        "uid",
        real_date("buy_time").alias("buy_date"),
        money("price").alias("price"),
        integer("qty").alias("qty"),
        "cate_id",
        money("discount").alias("discount"),
    )
    return orders.withColumn(
        "amount", (col("price") - col("discount")).cast(TOTAL_TYPE)
    )


def open_order_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the typed order table, partitioned by month with a separate partition for null dates."""
    return SnapshotTable(
        spark, path, TYPED_ORDERS_SCHEMA, part_by=trunc("buy_date", "month")
    )


def load_user_files(
    lines: DataFrame, output_path: str, quarantine: Quarantine
) -> DataFrame:
    """Write the users parsed from the given files to a new directory and return them."""
    require_path_absent(lines.sparkSession, output_path)
    quarantine.keep("lines", USER_FEED.rejected(lines))
    return write_new(parse_users(lines), output_path)


def load_order_files(
    lines: DataFrame,
    table: SnapshotTable,
    quarantine: Quarantine,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Load orders from the given files into the table and return the full table.

    Reloading a file replaces its existing rows. This also applies to an empty file if its
    ``file_name`` is in ``listing``. Only monthly partitions containing stale rows are rewritten.
    """
    quarantine.keep("lines", ORDER_FEED.rejected(lines))
    orders = typed_orders(lines)
    if not table.create(orders):
        file_names = lines.select("file_name")
        files = materialize(
            (file_names if listing is None else file_names.union(listing)).distinct()
        )
        stale_rows = lookup_join(table.read(), files, ["file_name"], "left_semi")
        table.update(
            lambda existing: lookup_join(
                existing, files, ["file_name"], "left_anti"
            ).unionByName(orders),
            parts=table.parts_of(stale_rows),
        )
    return table.read()


def load_order_folder(
    input_dir: str,
    table: SnapshotTable,
    quarantine: Quarantine,
    root: str | None = None,
) -> DataFrame:
    """Run ``load_order_files`` on all text files under a directory, including empty files."""
    listing = list_files(table.spark, input_dir, root)
    return load_order_files(
        read_lines(table.spark, input_dir, root), table, quarantine, listing
    )


def ingest_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user files into a typed table with row-level lineage."""
    scratch_dir = new_scratch_path(spark, "users")
    lines = read_table(spark, data_dir, "user_lines")
    return load_user_files(
        lines, f"{scratch_dir}/table", Quarantine(spark, f"{scratch_dir}/quarantine")
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files into a typed table with net amounts, partitioned by month."""
    scratch_dir = new_scratch_path(spark, "orders")
    return load_order_files(
        read_table(spark, data_dir, "order_lines"),
        open_order_table(spark, f"{scratch_dir}/table"),
        Quarantine(spark, f"{scratch_dir}/quarantine"),
    )
