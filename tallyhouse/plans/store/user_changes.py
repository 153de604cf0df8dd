"""Propagate user updates and deletes to the wide-column table's denormalised order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.cells import (
    CELL_COLUMNS,
    CELL_KEY,
    get_latest_cells,
    is_cell_of,
    to_cells,
    to_rows,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import require_path_absent, write_new
from tallyhouse.sources.tables import USER_DETAIL_COLUMNS, read_tables
from tallyhouse.sources.warehouse import UPDATE_SORT_COLUMNS


def apply_user_updates(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each user's latest update and return the latest cells.

    A delete removes all cells in the user's rows. Other updates overwrite the four user cells,
    removing any with a null value. New cells use the update's timestamp, so reruns are idempotent.
    """
    latest_updates = last_per_group(updates, ["uid"], UPDATE_SORT_COLUMNS)
    changed_rows = materialize(
        lookup_join(to_rows(cells, ["uid"]), latest_updates, ["uid"], "inner")
    )

    flagged_cells = lookup_join(
        cells, changed_rows.select("rowkey", "is_deleted"), ["rowkey"]
    )
    is_unchanged = col("is_deleted").isNull() | ~(
        col("is_deleted") | is_cell_of(USER_DETAIL_COLUMNS)
    )
    unchanged_cells = get_latest_cells(
        flagged_cells.filter(is_unchanged).drop("is_deleted")
    )
    non_deleted_rows = changed_rows.filter(~col("is_deleted"))
    updated_rows = non_deleted_rows.withColumnRenamed("changed_at", "written_at")
    return unchanged_cells.unionByName(
        to_cells(updated_rows, USER_DETAIL_COLUMNS, "written_at")
    )


def write_with_user_updates(
    cells: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Write the updated table in key order and return it.

    Writing to a new folder ensures that no output file contains any version of a deleted row. The
    old table's owner is responsible for removing it.
    """
    require_path_absent(cells.sparkSession, output)
    return write_new(
        sort_balanced(apply_user_updates(cells, updates), CELL_KEY), output
    )


def store_apply_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the wide-column table with user details updated and deleted users' rows removed."""
    cells, updates = read_tables(spark, data_dir, "stored_cells", "user_updates")
    output = f"{new_scratch_path(spark, 'updated-cells')}/table"
    return write_with_user_updates(cells, updates, output).select(*CELL_COLUMNS)
