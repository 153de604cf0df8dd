"""Replay archived data as a stream to rebuild a streaming job's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.locations import Location
from tallyhouse.sources.tables import SCHEMAS, table_path

# Maximum input bytes per micro-batch, regardless of the size of the backlog.
MAX_BATCH_BYTES = 256 * 2**30


def create_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_bytes)


def stream_folder(
    spark: SparkSession, folder: str, schema: str, **batch_limits: int
) -> DataFrame:
    """Stream Parquet files recursively from a folder as they arrive, oldest file first.

    ``batch_limits`` accepts ``files_per_batch`` or ``batch_bytes``.
    """
    reader = create_file_stream_reader(spark, **batch_limits).option(
        "recursiveFileLookup", True
    )
    return reader.schema(schema).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table in about ``num_batches`` micro-batches, or more if it is very large.

    The table is read in place. Batches contain whole files, so a single-file table is one batch.
    """
    path = table_path(data_dir, name)
    file_count, total_bytes = Location(spark, path).content()
    # Allow one extra average-sized file, since a batch stops before the file that exceeds its limit.
    batch_bytes = min(
        total_bytes // num_batches + total_bytes // max(file_count, 1) + 1,
        MAX_BATCH_BYTES,
    )
    # The file source rejects a path to a single file, but accepts a glob matching only that path.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    return stream_folder(spark, glob_pattern, SCHEMAS[name], batch_bytes=batch_bytes)
