"""Write numbered copies of user orders directly to a keyed store, without row numbers.

The row key is ``uid-buy_time`` followed by the copy number with no separator, so orders for the
same user and day overwrite each other. The joined row that sorts last is kept. Rows are
deduplicated before replication, so the sink receives each key once and the result does not depend
on task completion order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    struct,
)

from tallyhouse.functions.keys import key_prefix
from tallyhouse.functions.text import matches
from tallyhouse.operators.cells import COLUMN_FAMILY, QUALIFIERS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.plans.export.pairs import (
    USER_ORDER_SORT_COLUMNS,
    filter_orders_with_valid_keys,
)
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.keyed import KeyedTable, KeyedSink
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sources.tables import USER_DETAIL_COLUMNS, read_tables

DEFAULT_COPIES = 1000

PUT_ROWS_SCHEMA = (
    f"rowkey string, {COLUMN_FAMILY} struct<uid string, age int, sex string, active_date string, "
    "`limit` string, buy_time string, price string, qty string, cate_id string, discount string>, "
    "puts bigint"
)


def build_deduplicated_puts(
    users: DataFrame, orders: DataFrame, copies: int
) -> DataFrame:
    """Build one row per key, with its column family struct and pre-deduplication ``puts`` count."""
    if copies < 1:
        raise ValueError("at least one copy is needed")
    # The joined row that sorts last always uses the uid's last user row, so join only that row.
    deduped_users = users.groupBy("uid").agg(
        F.max(struct(*USER_DETAIL_COLUMNS)).alias("details"), count("*").alias("puts")
    )
    user_orders = lookup_join(
        orders, deduped_users.select("uid", "details.*", "puts"), ["uid"], "inner"
    )
    base_puts = _deduplicate_puts(
        user_orders.select(
            key_prefix().alias("rowkey"),
            struct(*USER_ORDER_SORT_COLUMNS).alias("pair"),
            "puts",
        )
    )
    cells = [
        col("pair")[name].alias(qualifier) for name, qualifier in QUALIFIERS.items()
    ]
    column_family = struct(cells).alias(COLUMN_FAMILY)
    return _replicate_with_suffixes(base_puts, copies).select(
        "rowkey", column_family, "puts"
    )


def put_user_orders(
    users: DataFrame,
    orders: DataFrame,
    sink: KeyedSink,
    quarantine: Quarantine,
    copies: int = DEFAULT_COPIES,
) -> None:
    """Upsert joined orders replicated ``copies`` times, e.g. to populate a store for a load test."""
    sink.put(
        build_deduplicated_puts(
            users, filter_orders_with_valid_keys(orders, quarantine), copies
        )
    )


def user_order_put_load(
    spark: SparkSession, data_dir: str, copies: int = 3
) -> DataFrame:
    """Upsert numbered copies of all joined orders into a keyed table and return its contents."""
    scratch_dir = new_scratch_path(spark, "puts")
    sink = KeyedTable(spark, f"{scratch_dir}/table", PUT_ROWS_SCHEMA)
    users, orders = read_tables(spark, data_dir, "t_user", "t_order")
    put_user_orders(
        users, orders, sink, Quarantine(spark, f"{scratch_dir}/quarantine"), copies
    )
    columns = [
        col(COLUMN_FAMILY)[qualifier].alias(name)
        for name, qualifier in QUALIFIERS.items()
    ]
    return sink.read().select("rowkey", *columns, "puts")


def _deduplicate_puts(puts: DataFrame) -> DataFrame:
    return puts.groupBy("rowkey").agg(
        F.max("pair").alias("pair"), F.sum("puts").alias("puts")
    )


def _replicate_with_suffixes(base_puts: DataFrame, copies: int) -> DataFrame:
    """Append each copy number to each key prefix, shuffling only the copies that could collide.

    For example, copy 10 of ``a-1`` and copy 0 of ``a-11`` share a key. A collision requires one
    prefix to equal another plus trailing digits, and copy numbers of different lengths.
    """

    def replicate(df: DataFrame) -> DataFrame:
        numbered = df.withColumn("copy", explode(sequence(lit(0), lit(copies - 1))))
        return numbered.select(concat("rowkey", "copy").alias("rowkey"), "pair", "puts")

    max_extra_digits = len(str(copies - 1)) - 1
    if max_extra_digits == 0:
        return replicate(base_puts)
    base_puts = materialize(base_puts)
    overlapping = materialize(
        _find_overlapping_prefixes(base_puts.select("rowkey"), max_extra_digits)
    )
    # Repartition because tasks are sized by their input, and these write ``copies`` times as much.
    num_partitions = get_shuffle_partitions(base_puts.sparkSession)
    disjoint_puts = base_puts.join(overlapping, "rowkey", "left_anti").repartition(
        num_partitions, "rowkey"
    )
    overlapping_puts = base_puts.join(overlapping, "rowkey", "left_semi").repartition(
        num_partitions, "rowkey"
    )
    return replicate(disjoint_puts).unionByName(
        _deduplicate_puts(replicate(overlapping_puts))
    )


def _find_overlapping_prefixes(prefixes: DataFrame, max_extra_digits: int) -> DataFrame:
    """Find prefixes that extend, or are extended by, another by up to ``max_extra_digits`` digits."""
    candidates = prefixes.withColumn(
        "cut", explode(sequence(lit(1), lit(max_extra_digits)))
    )
    truncated = candidates.filter(matches(right("rowkey", "cut"), "[0-9]+")).select(
        col("rowkey").alias("longer"),
        left("rowkey", length("rowkey") - col("cut")).alias("rowkey"),
    )
    overlaps = truncated.join(prefixes, "rowkey")
    return overlaps.select(
        explode(array("rowkey", "longer")).alias("rowkey")
    ).distinct()
