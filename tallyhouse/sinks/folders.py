"""Atomic Parquet writes: stage in a hidden directory, then commit with a single rename."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.locations import Location


@dataclass(frozen=True)
class Batch:
    """An idempotency key that lets a sink detect a replayed batch.

    Each writer must assign increasing batch numbers and submit its batches in that order.
    """

    writer: str
    number: int = 0


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"output location exists already: {path}")


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet to a path that must not already exist, and read the result back."""
    if not write_if_absent(df, path, partition_by):
        raise FileExistsError(f"output location exists already: {path}")
    return read_folders(df.sparkSession, [path], df.schema)


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write Parquet unless the path exists. A failed write leaves no partial output there."""
    target = Location(df.sparkSession, path)
    if target.exists():
        return False
    staging_dir = target.sibling(f"_staged-{uuid.uuid4().hex}")
    try:
        df.write.partitionBy(list(partition_by)).parquet(staging_dir.path)
        return staging_dir.move_unless_taken(target)
    finally:
        staging_dir.remove()


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory for a multi-table write and rename it to ``path`` on success."""
    require_path_absent(spark, path)
    target = Location(spark, path)
    staging_dir = target.sibling(f"_staged-{uuid.uuid4().hex}")
    try:
        yield staging_dir.path
        if not staging_dir.move_unless_taken(target):
            raise FileExistsError(f"output location exists already: {path}")
    finally:
        staging_dir.remove()


class AppendTable:
    """An append-only table with one directory per batch, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows unless this batch has already been committed."""
        batch_path = (
            f"{self.path}/batch={quote(batch.writer, safe='')}-{batch.number:010d}"
        )
        write_if_absent(df.select(self.schema.names), batch_path)

    def read(self) -> DataFrame:
        paths = [self.path] if Location(self.spark, self.path).exists() else []
        return read_folders(self.spark, paths, self.schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories, returning columns in schema order."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in schema
        ]
        return spark.range(1).selectExpr(null_exprs).limit(0)
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(*map(_quote_identifier, schema.names))
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
