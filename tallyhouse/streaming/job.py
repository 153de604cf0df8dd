"""Base classes and helpers for streaming jobs: storage layout, checkpointing and lifecycle."""

from __future__ import annotations

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.locations import Location
from tallyhouse.scratch import short_lived_steps
from tallyhouse.sinks.folders import Batch

log = logging.getLogger(__name__)

BATCH_INTERVAL = "10 seconds"

# Called once per batch, because a DataFrame created earlier would have a stale file listing.
TableReader = Callable[[], DataFrame]

_POLL_SECONDS = 0.2


@runtime_checkable
class KeyedReader(Protocol):
    """A user table reader that also supports lookups by key."""

    def of(self, df: DataFrame) -> DataFrame:
        """Return the users whose ``uid`` appears in ``df``."""


def fetch_users_for(df: DataFrame, reader: TableReader) -> DataFrame:
    """Read the current users, filtered to those in ``df`` if the reader supports key lookups."""
    return reader.of(df) if isinstance(reader, KeyedReader) else reader()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    Restarting a job with the same directory and source resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that belong in the streaming query plan."""
        return stream

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, interval: str | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``; if it is None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(self.prepare(stream).writeStream).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result, raising if the query fails."""
        self.start(stream, interval=None).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to persisted tables using ``foreachBatch``.

    Spark retries a batch if the query stopped before committing it. Every table tracks the batches
    it has committed, so on a retry ``apply`` performs only the missing writes.
    """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply a prepared batch to the tables. Each action on ``batch_df`` rereads the source."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it changes exactly when batch ids reset.
        query_id = json.loads(
            Location(self.spark, f"{self.checkpoint}/metadata").read_text()
        )["id"]
        start_time = time.monotonic()
        with short_lived_steps():
            self.apply(batch_df, Batch(query_id, batch_id))
        log.info(
            "batch %d of %s took %.1f s",
            batch_id,
            self.folder,
            time.monotonic() - start_time,
        )


def run_until(
    queries: Sequence[StreamingQuery], should_stop: Callable[[], bool]
) -> None:
    """Wait until asked to stop or a query ends, stop all gracefully, and raise any failure."""
    try:
        while all(query.isActive for query in queries) and not should_stop():
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            stop_gracefully(query)
    for query in queries:
        query.awaitTermination()


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the running batch to finish, then stop the query."""
    last_progress_ts = _get_last_progress_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _get_last_progress_timestamp(query) == last_progress_ts
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
