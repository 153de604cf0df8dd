"""State tables for the streaming jobs.

Spark's built-in windows and stream joins bound their state by dropping late rows. These jobs must
not drop any, so they keep their history in tables partitioned by day, to which each batch appends
its changes. No state accumulates in executor memory or is lost when an executor fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, struct, to_date, when
from pyspark.sql.types import StructType

from tallyhouse.functions.times import HOUR, timestamp_literal, to_seconds, span
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.runs import merge_runs, build_partial_runs
from tallyhouse.scratch import materialize
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import ChangeLog
from tallyhouse.sinks.snapshots import SnapshotTable

_LONG_RUN_SECONDS = 4 * HOUR
_LONG_RUNS_PARTITION = "long"


class TimeRange(NamedTuple):
    """The time range of a batch: the ``days`` it covers and its lower bound, ``first_second``."""

    days: set[str]
    first_second: int


def get_padded_time_range(
    df: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> TimeRange:
    """Return the range covered by the timestamps, padded by ``before`` and ``after`` seconds."""
    start_date = to_date(col(time_col) - span(before))
    end_date = to_date(col(time_col) + span(after))
    day = explode(sequence(start_date, end_date)).alias("day")
    days_df = df.select(day, to_seconds(time_col).alias("second"))
    daily_min_df = days_df.groupBy("day").agg(F.min("second").alias("second"))
    min_second_by_day = dict(
        daily_min_df.select(col("day").cast("string"), "second").collect()
    )
    return TimeRange(
        set(min_second_by_day), min(min_second_by_day.values(), default=0) - before
    )


def read_rows_since(table: SnapshotTable, start: str) -> DataFrame:
    """Read rows at or after ``start`` from a table partitioned by the date of its time column."""
    days = [day for day in table.parts() if day >= start.split()[0]]
    recent_df = table.read_since(days, to_seconds(timestamp_literal(start)))
    return recent_df.filter(col(table.timed_by) >= timestamp_literal(start))


def filter_by_batch_keys(
    state_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the state rows a batch can affect, using a null-safe semi join on ``keys``."""
    join_key = struct(*keys).alias("_key")
    batch_keys_df = batch_df.select(join_key).distinct()
    return lookup_join(
        state_df.select("*", join_key), batch_keys_df, ["_key"], "left_semi"
    ).drop("_key")


class SumTable(SnapshotTable):
    """One row per key, with the sum of every other column over all batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part_by: Column | None = None,
    ):
        super().__init__(spark, path, schema, part_by)
        self.keys = keys

    def add(self, df: DataFrame, batch: Batch) -> set[str] | None:
        """Add a batch idempotently. Return the affected partitions, or None if unpartitioned."""
        partitions = None if self.part_by is None else self.parts_of(df)
        df = df.select(self.schema.names)
        self.update(
            lambda state_df: self.compacted(state_df.unionByName(df)),
            batch,
            parts=partitions,
        )
        return partitions

    def compacted(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)


class SumLog(SumTable):
    """Sums for high-cardinality keys, where rewriting the table on every batch is too expensive.

    Each batch appends its partial sums, which are aggregated on read and compacted periodically.
    """

    def add(self, df: DataFrame, batch: Batch) -> None:
        self.append(self.compacted(df), batch)

    def sums_for(self, df: DataFrame) -> DataFrame:
        """Return one row of sums per key, covering at least the keys in ``df``."""
        return self.compacted(prefilter_by_keys(self.read(), df, self.keys))


class RunTable(ChangeLog):
    """Runs of events per key (see ``operators.runs``), partitioned by start date.

    The few runs that last for hours (bots and shared accounts) go into a separate partition, so
    any other run that an event can extend starts shortly before it. Runs of either kind that ended
    more than one gap before a batch's earliest event are not read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, event: str, gap: int):
        """``keys`` and ``event`` are DDL schemas; the first event field is the timestamp ``at``."""
        is_long = col("last.at") > col("first.at") + span(_LONG_RUN_SECONDS)
        partition = when(is_long, _LONG_RUNS_PARTITION).otherwise(
            to_date("first.at").cast("string")
        )
        schema = f"{keys}, first struct<{event}>, last struct<{event}>, events bigint"
        super().__init__(spark, path, schema, partition, timed_by="last.at")
        self.keys = StructType.fromDDL(keys).names
        self.event_fields = StructType.fromDDL(event).names
        self.gap = gap

    def absorb(self, events_df: DataFrame, batch: Batch) -> None:
        """Extend, merge and create runs from a batch of events, however late they arrive."""
        new_runs_df = materialize(
            build_partial_runs(
                events_df, self.keys, struct(self.event_fields), self.gap
            )
        )
        # A partial run ends less than one gap after it starts.
        time_range = get_padded_time_range(
            new_runs_df,
            "first.at",
            before=self.gap + _LONG_RUN_SECONDS,
            after=2 * self.gap,
        )
        candidates_df = self.read_since(
            time_range.days | {_LONG_RUNS_PARTITION},
            time_range.first_second + _LONG_RUN_SECONDS,
        )
        old_runs_df = materialize(
            self.current(filter_by_batch_keys(candidates_df, new_runs_df, self.keys))
        )
        self.replace(
            old_runs_df,
            merge_runs(old_runs_df.unionByName(new_runs_df), self.keys, self.gap),
            batch,
        )
