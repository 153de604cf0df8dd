"""Skew-resistant ordered window functions, for keys too large for one task.

A window partitioned only by key sorts all of a hot key's rows in one task. Here those rows are
split into *blocks* that are processed independently: by hour, then by minute within a hot hour,
and so on down to offset ranges within one timestamp. Each block is preceded by a carry row that
summarises the key's earlier blocks, so the only window over an entire hot key sees one row per
block. All other keys use a plain window.

``cuts`` lists the bucketing expressions from coarse to fine. Taken together they must be
non-decreasing along ``order``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lit, struct, when, xxhash64

from tallyhouse.functions.times import HOUR, MINUTE, integer_divide, time_bucket_index
from tallyhouse.operators.skew import estimate_salt_buckets

AggregateFunction = Callable[[str], Column]

NUMBERS_PER_BLOCK = 2**14


def number_bucket(column: str) -> Column:
    """Bucket an offset or id column into fixed-size ranges."""
    return integer_divide(column, NUMBERS_PER_BLOCK)


def time_buckets(order: Sequence[str]) -> list[Column]:
    """Return ``cuts`` for an ordering that starts with a timestamp and ends with an offset or id."""
    buckets = [time_bucket_index(order[0], seconds) for seconds in (HOUR, MINUTE, 1)]
    return [*buckets, struct(*order[:-1], number_bucket(order[-1]).alias("stretch"))]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: Sequence[Column],
    **aggregates: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with an input expression, for example
    ``spent=(F.sum, F.col("amount"))``.
    """

    def build_exprs(
        window: WindowSpec, end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return {
            name: agg_func(name).over(frame)
            for name, (agg_func, _) in aggregates.items()
        }

    def build_carry_rows(hot_rows: DataFrame, block_cols: list[str]) -> DataFrame:
        block_aggs = [
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        ]
        blocks = hot_rows.groupBy(*keys, *block_cols).agg(*block_aggs)
        return blocks.withColumns(
            build_exprs(Window.partitionBy(*keys).orderBy(*block_cols), end=-1)
        )

    input_df = rows.withColumns({name: expr for name, (_, expr) in aggregates.items()})
    return _apply_blockwise_window(
        input_df, keys, order, cuts, build_carry_rows, build_exprs
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous_<value>`` from the key's preceding row; null on a key's first row."""

    def build_exprs(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": lag(name).over(window) for name in values}

    def build_carry_rows(hot_rows: DataFrame, block_cols: list[str]) -> DataFrame:
        record = struct(*dict.fromkeys([*order, *values]))
        last_rows = hot_rows.groupBy(*keys, *block_cols).agg(
            F.max(record).alias("_last")
        )
        previous_last = lag("_last").over(
            Window.partitionBy(*keys).orderBy(*block_cols)
        )
        shifted = last_rows.withColumn("_last", previous_last).filter(
            col("_last").isNotNull()
        )
        return shifted.select(*keys, *block_cols, "_last.*")

    return _apply_blockwise_window(
        rows, keys, order, cuts, build_carry_rows, build_exprs
    )


def _apply_blockwise_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: Sequence[Column],
    build_carry_rows: Callable[[DataFrame, list[str]], DataFrame],
    build_exprs: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    bucketed, block_cols = _with_block_columns(rows, keys, cuts)
    if not block_cols:
        return rows.withColumns(build_exprs(Window.partitionBy(*keys).orderBy(*order)))
    carry_df = build_carry_rows(bucketed.filter("_is_hot"), block_cols).withColumn(
        "_is_own", lit(False)
    )
    data_df = bucketed.withColumn("_is_own", lit(True))
    window = Window.partitionBy(*keys, *block_cols).orderBy("_is_own", *order)
    windowed = data_df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        build_exprs(window)
    )
    return windowed.filter("_is_own").drop("_is_own", *block_cols)


def _with_block_columns(
    rows: DataFrame, keys: Sequence[str], cuts: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Add columns identifying each row's block. Each level splits only groups that are still hot."""
    group_hashes = [xxhash64(*keys, *cuts[:depth]) for depth in range(len(cuts))]
    hot_hashes = list(estimate_salt_buckets(rows, *group_hashes))
    if not hot_hashes:
        return rows, []
    hot_groups = rows.sparkSession.createDataFrame(pa.table({"group": hot_hashes}))
    marker_cols = [f"_hot_{depth}" for depth in range(len(cuts))]
    is_hot = col(marker_cols[0]).isNotNull()
    block_exprs = {"_is_hot": is_hot}
    for depth, (marker, group_hash, bucket) in enumerate(
        zip(marker_cols, group_hashes, cuts)
    ):
        rows = rows.join(
            broadcast(hot_groups.toDF(marker)), group_hash == col(marker), "left"
        )
        is_hot &= col(marker).isNotNull()
        block_exprs[f"_cut_{depth}"] = when(is_hot, bucket)
    return rows.withColumns(block_exprs).drop(*marker_cols), list(block_exprs)
