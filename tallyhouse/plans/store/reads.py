"""Read the wide-column table as rows, or scan a range of row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from tallyhouse.operators.cells import CELL_KEY, to_rows
from tallyhouse.sources.tables import read_table


def scan_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Return the latest cells with row keys in ``[start, stop)``; ``None`` means unbounded.

    The bounds are pushed down to the Parquet scan, which prunes row groups if the table is sorted.
    """
    if start is not None:
        cells = cells.filter(col("rowkey") >= start)
    if stop is not None:
        cells = cells.filter(col("rowkey") < stop)
    return cells.groupBy(*CELL_KEY).agg(
        max_by("cell_value", "written_at").alias("cell_value"),
        F.max("written_at").alias("written_at"),
        count("*").alias("versions"),
    )


def stored_rows_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-column table as ten-column rows, using each cell's latest version."""
    return to_rows(read_table(spark, data_dir, "stored_cells"))


def stored_rows_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str = "0-2024-01-03",
    stop: str = "0-2024-01-10",
) -> DataFrame:
    """Return the latest cells in a row key range, such as one user's orders between two dates."""
    return scan_range(read_table(spark, data_dir, "stored_cells"), start, stop)
