"""Incrementally sync an order table with a directory as files are added, changed, emptied or deleted.

Each run lists the directory tree and reads only files that are new or whose size or modification
time changed. It appends their orders under a new ``load_id``, then replaces the file manifest,
which maps each file to its current load. That commit atomically exposes the new rows and hides the
old ones, so a run never rewrites stored orders and a failed run has no visible effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.ingest.typed_tables import TYPED_ORDERS_SCHEMA, typed_orders
from tallyhouse.scratch import materialize, short_lived_steps
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.feeds import ORDER_FEED
from tallyhouse.sources.text_files import (
    list_file_metadata,
    read_lines,
    read_lines_from_files,
)

LOADED_FILES_SCHEMA = (
    "file_name string, size bigint, modified_ms bigint, load_id string"
)

_FILE_METADATA_COLUMNS = ["file_name", "size", "modified_ms"]


class SyncedOrderTable:
    """Typed orders from one directory tree, keyed by relative path and line. Single writer only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = SnapshotTable(spark, f"{path}/files", LOADED_FILES_SCHEMA)
        self.loads = SnapshotTable(
            spark, f"{path}/orders", f"{TYPED_ORDERS_SCHEMA}, load_id string"
        )

    def read(self) -> DataFrame:
        """Return the orders as of the last successful sync."""
        # Read the manifest first: a newer one could reference a load missing from the orders snapshot.
        manifest = self.files.read()
        return _filter_by_files(manifest, self.loads.read()).drop("load_id")

    def sync(self, root: str, quarantine: Quarantine) -> dict[str, int]:
        """Sync the table with ``root`` and return counts of loaded, unchanged and dropped files.

        Both emptied and deleted files count as ``dropped``. A missing root raises an error, so a
        wrong path cannot truncate the table.
        """
        with short_lived_steps():
            manifest = self.files.read()
            listing = materialize(
                list_file_metadata(self.spark, root).join(
                    manifest, _FILE_METADATA_COLUMNS, "left"
                )
            )
            num_files, num_unchanged = listing.select(
                count("*"), count("load_id")
            ).first()
            num_dropped = manifest.join(listing, "file_name", "left_anti").count()
            num_loaded = num_files - num_unchanged
            load_id = uuid.uuid4().hex
            if num_loaded:
                lines = _read_pending_lines(
                    listing, root, are_all_new=not num_unchanged
                )
                quarantine.keep("lines", ORDER_FEED.rejected(lines))
                self.loads.append(
                    typed_orders(lines).withColumn("load_id", lit(load_id))
                )
            if num_loaded or num_dropped:
                self.files.update(lambda _: listing.fillna(load_id, ["load_id"]))
        return {
            "loaded": num_loaded,
            "unchanged": num_unchanged,
            "dropped": num_dropped,
        }

    def compact(self) -> None:
        """Rewrite the table to remove unreferenced rows left by replaced files and failed runs."""
        self.loads.update(lambda orders: _filter_by_files(self.files.read(), orders))


def _read_pending_lines(listing: DataFrame, root: str, are_all_new: bool) -> DataFrame:
    if are_all_new:
        return read_lines(listing.sparkSession, root, root)
    # Materialize the pending files so the join strategy uses their size, not the full listing's.
    return read_lines_from_files(
        materialize(listing.filter(col("load_id").isNull())), root
    )


def _filter_by_files(manifest: DataFrame, orders: DataFrame) -> DataFrame:
    join_keys = ["file_name", "load_id"]
    return lookup_join(
        orders, manifest.select(join_keys), join_keys, "left_semi"
    ).select(orders.columns)
