"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.locations import Location

_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, for jobs with no explicit output location."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    The result survives executor loss. Unlike ``checkpoint()``, writing Parquet executes the plan
    only once, and gives downstream plans column pruning and accurate size statistics for join
    planning. The files are deleted on application exit, or at the end of the enclosing
    ``short_lived_steps`` block.
    """
    spark = rows.sparkSession
    location = Location(spark, new_scratch_path(spark, "step"))
    rows.write.parquet(location.path)
    if (scoped_locations := _temp_locations.get()) is None:
        location.remove_on_exit()
    else:
        scoped_locations.append(location)
    return spark.read.schema(rows.schema).parquet(location.path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not fill the disk."""
    scoped_locations: list[Location] = []
    token = _temp_locations.set(scoped_locations)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for location in scoped_locations:
            location.remove()


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates it materialized."""
    outer_context = copy_context()
    with short_lived_steps():
        return outer_context.run(materialize, build_df())


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block instead of at garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame within the block; partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
