"""Sinks that upsert full rows by key, like puts in a wide-column store.

Input rows have a unique ``rowkey`` and one struct column per column family, whose fields are the
column qualifiers. Puts are idempotent, so tasks can be retried safely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.logs import UpsertLog


class KeyedSink(Protocol):
    """A sink that supports upserts by row key."""

    def put(self, df: DataFrame) -> None:
        """Upsert rows by key, raising on any failure."""


class StoreClient(Protocol):
    """An open connection to a wide-column store."""

    def put(self, rowkey: bytes, cells: Mapping[bytes, bytes | None]) -> None:
        """Write one row's cells, keyed by ``family:qualifier``; ``None`` deletes a cell."""


class KeyedTable:
    """A keyed sink backed by Parquet snapshots. Puts are appended; the last write per key wins."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._log = UpsertLog(
            spark, path, f"{schema}, put_no bigint", ["rowkey"], ["put_no"]
        )

    def put(self, df: DataFrame) -> None:
        batch = Batch("put", self._log.last_batches().get("put", 0) + 1)
        if not self._log.append(df.withColumn("put_no", lit(batch.number)), batch):
            raise RuntimeError(
                f"another process is putting rows into {self._log.root.path}"
            )

    def read(self) -> DataFrame:
        return self._log.current().drop("put_no")


class StoreClientSink:
    """A sink that writes to a store from the executors, using one connection per partition.

    ``connect`` is serialized and sent to the executors. Its context manager should flush on exit.
    """

    def __init__(self, connect: Callable[[], AbstractContextManager[StoreClient]]):
        self.connect = connect

    def put(self, df: DataFrame) -> None:
        families = [
            field for field in df.schema if isinstance(field.dataType, StructType)
        ]
        columns = [
            (family.name, name) for family in families for name in family.dataType.names
        ]
        column_names = [
            f"{family}:{qualifier}".encode() for family, qualifier in columns
        ]
        value_exprs = [
            col(family)[qualifier].cast("string") for family, qualifier in columns
        ]
        connect = self.connect

        def put_partition(partition: Iterator[Row]) -> None:
            with connect() as client:
                for rowkey, *values in partition:
                    encoded = [
                        None if value is None else value.encode() for value in values
                    ]
                    client.put(rowkey.encode(), dict(zip(column_names, encoded)))

        df.select("rowkey", *value_exprs).foreachPartition(put_partition)


def create_hbase_sink(
    host: str, table: str, cells_per_request: int = 10_000
) -> StoreClientSink:
    """Create an HBase sink that uses a Thrift gateway. Requires ``happybase`` on the executors."""

    class BatchedPuts:
        def __init__(self, batch):
            self.batch = batch

        def put(self, rowkey: bytes, cells: Mapping[bytes, bytes | None]) -> None:
            non_null_cells = {
                name: value for name, value in cells.items() if value is not None
            }
            self.batch.put(rowkey, non_null_cells)
            if columns_to_delete := sorted(cells.keys() - non_null_cells):
                self.batch.delete(rowkey, columns_to_delete)

    @contextmanager
    def connect() -> Iterator[StoreClient]:
        import happybase

        with closing(happybase.Connection(host)) as connection:
            with connection.table(table).batch(batch_size=cells_per_request) as batch:
                yield BatchedPuts(batch)

    return StoreClientSink(connect)
