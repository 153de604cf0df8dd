"""Read folders of text files as numbered lines.

Files are read in parallel splits. Lines are numbered within each split, then offset by the line
counts of the preceding splits to get their position in the file.

Folders are read recursively. Subfolders often repeat names such as ``part-00000``, so ``file_name``
is the full path or, if ``root`` is given, the relative path, which is stable if the tree is moved.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    substr,
    unix_millis,
    url_decode,
    xxhash64,
)

from tallyhouse.locations import Location
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.replay import create_file_stream_reader

_SPLIT_KEYS = ["file_path", "split_start"]

# Broadcasting three numbers per split covers 250 TB of large files without shuffling the lines.
_MAX_BROADCAST_SPLITS = 2_000_000

_PATH_BUCKETS = 2**16


def read_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read all files under a folder as ``file_name``, ``line_no`` and ``line_text`` rows."""
    return _materialize_and_number_lines(
        _with_source_file(
            spark.read.text(folder, recursiveFileLookup=True), folder, root
        )
    )


def list_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """List ``file_name``, ``file_path``, ``size`` and ``modified_ms`` for each non-empty file."""
    files = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    metadata = files.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("file_path"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified_ms"),
    )
    return metadata.select(_relative_file_name(spark, root, root), "*")


def read_lines_from_files(files: DataFrame, root: str) -> DataFrame:
    """Read numbered lines from one or more files listed by ``list_file_metadata``.

    The scan filters on path hash buckets, which unlike the paths are bounded in number, and skips
    the files in all other buckets.
    """
    spark = files.sparkSession
    bucket_expr = f"pmod(xxhash64(file_path), {_PATH_BUCKETS})"
    bucket_ids = ", ".join(
        str(row[0]) for row in files.selectExpr(bucket_expr).distinct().collect()
    )
    text = spark.read.text(root, recursiveFileLookup=True)
    candidate_lines = _with_source_file(text, root, root).filter(
        f"{bucket_expr} IN ({bucket_ids})"
    )
    return lookup_join(
        _materialize_and_number_lines(candidate_lines),
        files.select("file_name"),
        ["file_name"],
        "left_semi",
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Stream lines from files as they arrive; apply ``number_lines`` to each micro-batch."""
    text = create_file_stream_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return _with_source_file(text, folder, root)


def list_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """List the ``file_name`` of every file that ``read_lines`` reads, including empty files."""
    paths = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    files = spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))
    return files.select(_relative_file_name(spark, folder, root))


def decode_uri_path(uri: str) -> Column:
    """Decode a URI-encoded path reported by Spark, preserving literal plus signs."""
    normalized_uri = regexp_replace(uri, "^([^/]*:)///", "$1/")
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to scanned lines, or return them unchanged if the column already exists."""
    if "line_no" in lines.columns:
        return lines
    if "serial" not in lines.columns:
        lines = _with_monotonic_id(lines)
    # The upper bits of a monotonically increasing ID hold the task's partition ID.
    split_key = {"task": shiftright("serial", 33), "split": xxhash64(*_SPLIT_KEYS)}
    lines = lines.withColumns(split_key)
    split_stats = lines.groupBy(*_SPLIT_KEYS, *split_key).agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    lines_before = F.sum("size").over(file_window) - col("size")
    line_offset = (lines_before + 1 - col("first")).alias("shift")
    split_offsets = materialize(split_stats.select(*split_key, line_offset))
    if split_offsets.count() <= _MAX_BROADCAST_SPLITS:
        split_offsets = broadcast(split_offsets)
    numbered = lines.join(split_offsets, list(split_key))
    numbered = numbered.withColumn("line_no", col("serial") + col("shift"))
    return numbered.drop(*_SPLIT_KEYS, *split_key, "serial", "shift")


def _materialize_and_number_lines(lines: DataFrame) -> DataFrame:
    # Numbering reads the lines twice, and split boundaries can differ if the executor count changes.
    return number_lines(materialize(_with_monotonic_id(lines)))


def _with_source_file(text: DataFrame, folder: str, root: str | None) -> DataFrame:
    lines = text.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    return lines.select(_relative_file_name(text.sparkSession, folder, root), "*")


def _relative_file_name(spark: SparkSession, folder: str, root: str | None) -> Column:
    prefix = "" if root is None else f"{Location(spark, root).full_path().rstrip('/')}/"
    if not f"{Location(spark, folder).full_path()}/".startswith(prefix):
        raise ValueError(f"{folder} does not lie under {root}")
    return substr(decode_uri_path("file_path"), lit(len(prefix) + 1)).alias("file_name")


def _with_monotonic_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("serial", monotonically_increasing_id())
