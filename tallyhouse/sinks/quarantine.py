"""Quarantine storage for rows rejected by batch jobs, so that no data is silently dropped."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.folders import write_new

log = logging.getLogger(__name__)


class Quarantine:
    """A directory with one table per kind of rejected row, partitioned by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.counts: dict[str, int] = {}

    def keep(self, kind: str, rejected: DataFrame) -> int:
        """Write the rejected rows, update ``counts`` and return the number of rows written."""
        run_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        run_path = f"{self.path}/{kind}/run={run_id}"
        count = write_new(rejected, run_path).count()
        self.counts[kind] = self.counts.get(kind, 0) + count
        log.info("quarantined %d %s in %s", count, kind, run_path)
        return count

    def read(self, kind: str) -> DataFrame:
        """Read the rejected rows of the given kind across all runs."""
        return self.spark.read.parquet(f"{self.path}/{kind}")
