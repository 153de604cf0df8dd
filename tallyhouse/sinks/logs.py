"""Merge-on-read tables in which each batch appends only its own changes.

Changes are merged at read time, and the merged result is persisted whenever ``append`` compacts
small directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ranking import last_per_group
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.snapshots import SnapshotTable


class UpsertLog(SnapshotTable):
    """A log of row versions where the latest by ``order`` wins. Keys must be unique per write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.order = order

    def current(self) -> DataFrame:
        """Return the latest record for each key."""
        folders = self._latest().folders()
        return (
            self.compacted(self._rows(folders))
            if len(folders) > 1
            else self._rows(folders)
        )

    def compacted(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self.keys, self.order)


class ChangeLog(SnapshotTable):
    """A set of rows stored as a changelog, with ``sign`` 1 for inserts and -1 for deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_by: Column,
        timed_by: str | None = None,
    ):
        super().__init__(
            spark, path, f"{schema}, sign bigint", part_by, timed_by=timed_by
        )
        self.columns = self.schema.names[:-1]

    def current(self, entries: DataFrame | None = None) -> DataFrame:
        """Return the current rows of the full log, or of ``entries`` filtered from ``read``."""
        return self.compacted(self.read() if entries is None else entries).drop("sign")

    def replace(
        self, old_rows: DataFrame, new_rows: DataFrame, batch: Batch, growth: int = 0
    ) -> None:
        """Replace current ``old_rows`` with ``new_rows``, once per batch, skipping unchanged rows.

        ``growth`` is the estimated net increase in row count, used only to size partitions.
        """
        deletes = old_rows.select(*self.columns, lit(-1).alias("sign"))
        inserts = new_rows.select(*self.columns, lit(1).alias("sign"))
        self.append(
            self._netted(deletes.unionByName(inserts), 2 * old_rows.count() + growth),
            batch,
        )

    def last_entries(self) -> DataFrame:
        """Return the latest batch's changes, even if they were compacted with older entries."""
        superseded, written = self.last_change()
        return self.compacted(
            written.unionByName(superseded.withColumn("sign", -col("sign")))
        )

    def compacted(self, df: DataFrame) -> DataFrame:
        return self._netted(df, df.count())

    def _netted(self, entries: DataFrame, count: int) -> DataFrame:
        repartitioned = repartition_by_row_count(entries, self.columns, count)
        return (
            repartitioned.groupBy(*self.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
