"""Bulk and incremental loads of user orders into the wide-column table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.keys import ROW_NUMBER_DIGITS, rowkey_number
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.locations import Location
from tallyhouse.operators.cells import (
    CELL_COLUMNS,
    CELL_KEY,
    get_latest_cells,
    to_rows,
    to_sorted_cells,
    drop_replaced_cells,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.plans.export.cell_files import read_cell_files
from tallyhouse.plans.export.pairs import (
    KeyedUserOrders,
    filter_orders_with_valid_keys,
    join_users_to_orders,
    with_rowkeys,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.tables import CELLS_SCHEMA, read_tables


class _SortedCellTable(SnapshotTable):
    def compacted(self, rows: DataFrame) -> DataFrame:
        return sort_balanced(rows, [*CELL_KEY, "written_at"])


class CellTable:
    """The wide-column table, stored as Parquet snapshots with every file sorted by key.

    Until the first write, reads return the ``earlier`` cells, if provided. Every write records
    its version as batch metadata, so the next version can be determined without scanning cells.
    """

    def __init__(
        self, spark: SparkSession, path: str, earlier: DataFrame | None = None
    ):
        self.spark = spark
        self._snapshots = _SortedCellTable(spark, path, CELLS_SCHEMA)
        self._earlier = earlier

    def read(self) -> DataFrame:
        """Return all versions of all cells."""
        return self._earlier if self._is_unwritten() else self._snapshots.read()

    def after_load(self, version: datetime) -> DataFrame:
        """Return the latest cells as of a load, with ``is_loaded`` flagging those it wrote.

        The loaded cells are already known to be the latest, so they are not shuffled.
        """
        cells = self.read()
        written_at = col("written_at")
        loaded = cells.filter(written_at == _version_literal(version))
        unchanged = get_latest_cells(
            drop_replaced_cells(
                cells.filter(written_at < _version_literal(version)), loaded
            )
        )
        is_loaded = (written_at == _version_literal(version)).alias("is_loaded")
        return loaded.unionByName(unchanged).select(*CELL_COLUMNS, is_loaded)

    def load(self, sorted_cells: DataFrame, name: str) -> datetime | None:
        """Load an export as the latest version of its cells, superseding older versions on read.

        The cells are written as is and committed in one snapshot; no existing file is read or
        rewritten. Returns their ``written_at``, or ``None`` if ``name`` was already loaded.
        """
        writer = f"export {name}"
        if self._snapshots.includes(Batch(writer)):
            return None
        version = self._next_version()
        cells = sorted_cells.withColumn("written_at", _version_literal(version))
        self._snapshots.update(
            lambda _: cells, _batch_for_version(writer, version), parts=[]
        )
        return version

    def compact(self) -> None:
        """Rewrite the table as one sorted set of files, keeping only each cell's latest version."""
        if self._snapshots.exists():
            self._snapshots.update(
                lambda cells: sort_balanced(get_latest_cells(cells), CELL_KEY)
            )

    def load_files(self, folder: str) -> datetime | None:
        """Load an export's cell files, identifying the export by the run id in the file names."""
        cells = read_cell_files(self.spark, folder).sortWithinPartitions(*CELL_KEY)
        return self.load(cells, name=Location(self.spark, folder).names()[-1])

    def append_missing(
        self,
        users: DataFrame,
        orders: DataFrame,
        quarantine: Quarantine,
        digits: int = ROW_NUMBER_DIGITS,
    ) -> KeyedUserOrders:
        """Append and return the user orders for each user-day that has no stored row.

        Row numbering continues after the highest stored number, so row keys are never reused.
        All versions of existing cells are preserved. Appends must not run concurrently.
        """
        stored = self.read()
        max_row_number = stored.agg(F.max(rowkey_number("rowkey"))).first()[0]
        loaded_user_days = (
            to_rows(stored, ["uid", "buy_time"]).select("uid", "buy_time").distinct()
        )
        missing = lookup_join(
            filter_orders_with_valid_keys(orders, quarantine),
            loaded_user_days,
            ["uid", "buy_time"],
            "left_anti",
        )
        start = 0 if max_row_number is None else max_row_number + 1
        new_orders = with_rowkeys(join_users_to_orders(users, missing), start, digits)

        version = self._next_version()
        if new_orders.count:
            cells = to_sorted_cells(new_orders.rows).withColumn(
                "written_at", _version_literal(version)
            )
            self._snapshots.append(cells, _batch_for_version("append", version))
        return new_orders

    def _is_unwritten(self) -> bool:
        return self._earlier is not None and not self._snapshots.exists()

    def _next_version(self) -> datetime:
        """Return the current time or, under clock skew, a time just after the latest version.

        Before the first write, this also seeds the table with all versions of the earlier cells.
        """
        if self._is_unwritten():
            max_written_at = self._earlier.agg(
                F.max("written_at").cast("string")
            ).first()[0]
            seed_batch = _batch_for_version(
                "earlier",
                (
                    datetime.fromisoformat(max_written_at)
                    if max_written_at
                    else datetime.min
                ),
            )
            self._snapshots.create(self._snapshots.compacted(self._earlier), seed_batch)
        last_batch_number = max(self._snapshots.last_batches().values(), default=0)
        return max(
            _utc_now(), datetime.min + (last_batch_number + 1) * timedelta.resolution
        )


def user_order_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load all user orders into the wide-column table and return its latest cells."""
    folder = new_scratch_path(spark, "bulk-load")
    users, orders, cells = read_tables(
        spark, data_dir, "t_user", "t_order", "stored_cells"
    )
    user_orders = join_users_to_orders(
        users,
        filter_orders_with_valid_keys(
            orders, Quarantine(spark, f"{folder}/quarantine")
        ),
    )
    table = CellTable(spark, f"{folder}/table", earlier=cells)
    return table.after_load(
        table.load(to_sorted_cells(with_rowkeys(user_orders).rows), str(data_dir))
    )


def user_order_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the user-days missing from the wide-column table and return the new rows."""
    folder = new_scratch_path(spark, "append")
    users, orders, cells = read_tables(
        spark, data_dir, "t_user", "t_order", "stored_cells"
    )
    table = CellTable(spark, f"{folder}/table", earlier=cells)
    new_orders = table.append_missing(
        users, orders, Quarantine(spark, f"{folder}/quarantine")
    )
    return new_orders.rows.drop("row_index")


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _batch_for_version(writer: str, version: datetime) -> Batch:
    return Batch(writer, (version - datetime.min) // timedelta.resolution)


def _version_literal(version: datetime) -> Column:
    return timestamp_literal(version.isoformat())
