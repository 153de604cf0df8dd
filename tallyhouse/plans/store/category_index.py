"""Secondary index on the wide-column table by category and day.

The table's row key order only supports lookups by user. The index sorts the row keys by category
and time, so a category's orders in a date range can be found without reconstructing every row
from its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.cells import to_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.tables import read_table

INDEX_SORT_COLUMNS = ("cate_id", "buy_time", "rowkey")

# Maximum number of row keys to push down to the Parquet scan for row group pruning.
_MAX_KEYS_IN_SCAN = 2000


def write_category_index(cells: DataFrame, output: str) -> DataFrame:
    """Write and return a sorted index of the rows that currently have a category and a time."""
    entries = (
        to_rows(cells, ["cate_id", "buy_time"]).dropna().select(*INDEX_SORT_COLUMNS)
    )
    return write_new(sort_balanced(entries, INDEX_SORT_COLUMNS), output)


def scan_by_category(
    cells: DataFrame, index: DataFrame, category: str, start: str, stop: str
) -> DataFrame:
    """Return the rows of one category with ``buy_time`` in ``[start, stop)``."""
    time = col("buy_time")
    entries = index.filter(
        (col("cate_id") == category) & (time >= start) & (time < stop)
    )
    keys = materialize(entries.select("rowkey"))
    if keys.count() <= _MAX_KEYS_IN_SCAN:
        return to_rows(
            cells.filter(col("rowkey").isin([key for (key,) in keys.collect()]))
        )
    return to_rows(lookup_join(cells, keys, ["rowkey"], "left_semi"))


def store_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of the wide-column table's row keys, sorted by category and time."""
    cells = read_table(spark, data_dir, "stored_cells")
    return write_category_index(
        cells, f"{new_scratch_path(spark, 'category-index')}/table"
    )
