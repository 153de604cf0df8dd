"""A Parquet table with atomic, snapshot-based commits.

Plain Parquet has no ``MERGE``, and overwriting a directory exposes partial results to readers and
loses the old rows if the job fails. Each write therefore goes to a new folder under ``data/``, and
a versioned manifest under ``snapshots/`` then lists the table's folders and committed batches.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.times import HOUR, to_seconds
from tallyhouse.locations import Location
from tallyhouse.sinks.folders import Batch, read_folders

_PARTITION_COLUMN = "part"
_STORED_SECOND_COLUMN = "stored_second"
_DEFAULT_PARTITION = "all"
_NULL_PARTITION = "none"
_MAX_FOLDERS_PER_PART = 32
_MAX_COMMIT_ATTEMPTS = 20
_KEPT_SNAPSHOT_FILES = 60


@dataclass(frozen=True)
class Snapshot:
    """Manifest of each partition's data folders (oldest first) and each writer's last batch."""

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch) -> bool:
        return (
            batch.writer in self.batches and self.batches[batch.writer] >= batch.number
        )

    def folders(self, parts: Collection[str] | None = None) -> set[str]:
        selected_parts = self.parts if parts is None else parts
        return {
            folder for part in selected_parts for folder in self.parts.get(part, [])
        }

    def following(
        self,
        removed: Collection[str],
        added: dict[str, str],
        batches: Collection[Batch],
    ) -> Snapshot:
        """Return the next snapshot, applying the folder changes and recording ``batches``."""
        parts = {
            part: [f for f in dirs if f not in removed]
            for part, dirs in self.parts.items()
        }
        for part, folder in added.items():
            parts.setdefault(part, []).append(folder)
        committed = self.batches | {batch.writer: batch.number for batch in batches}
        return Snapshot(
            self.version + 1,
            {part: dirs for part, dirs in parts.items() if dirs},
            committed,
        )


class SnapshotTable:
    """A table with atomic updates that are idempotent per batch.

    If ``part_by`` is set, rows are partitioned by that expression (usually a date), and an update
    rewrites only the specified partitions. Data written by this instance expires ``keep_seconds``
    after it is superseded, so reads must finish within that time. Data left by earlier runs is not
    deleted, only reported by ``unused_folders``.

    ``timed_by`` names a timestamp column that is often filtered by a lower bound. Spark does not
    push ``timestamp_ntz`` predicates down to Parquet, so the value is also stored in seconds in a
    hidden numeric column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_by: Column | None = None,
        keep_seconds: float = 6 * HOUR,
        timed_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.part_by = part_by
        self.keep_seconds = keep_seconds
        self.timed_by = timed_by
        self._own_versions: list[int] = []
        self._own_writes: dict[str, float] = {}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) from the latest snapshot."""
        return self._rows(self._latest().folders(parts))

    def read_since(
        self, parts: Collection[str], start_second: Column | int
    ) -> DataFrame:
        """Read the given partitions, excluding rows timestamped before ``start_second``.

        ``start_second`` is a constant ``to_seconds`` value. Predicate pushdown skips files and
        pages that contain only earlier rows.
        """
        read_schema = StructType(
            [*self.schema, StructField(_STORED_SECOND_COLUMN, LongType())]
        )
        rows = read_folders(
            self.spark, self._paths(self._latest().folders(parts)), read_schema
        )
        return rows.filter(
            (col(_STORED_SECOND_COLUMN) >= start_second) | isnull(_STORED_SECOND_COLUMN)
        ).drop(_STORED_SECOND_COLUMN)

    def exists(self) -> bool:
        return bool(self._versions())

    def includes(self, batch: Batch) -> bool:
        return self._latest().includes(batch)

    def last_batches(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        return self._latest().batches

    def parts(self) -> list[str]:
        return sorted(self._latest().parts)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the given rows belong to."""
        return collect_partition_names(rows, self.part_by)

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by the latest commit."""
        latest = self._latest()
        new_folders = latest.folders()
        old_folders = self._snapshot(latest.version - 1).folders()
        return self._rows(old_folders - new_folders), self._rows(
            new_folders - old_folders
        )

    def create(self, rows: DataFrame, *batches: Batch) -> bool:
        """Create the table with the given rows; do nothing if it already exists."""
        return not self.exists() and self._commit(
            Snapshot(), rows, (), batches, gather=False
        )

    def update(
        self,
        change: Callable[[DataFrame], DataFrame],
        *batches: Batch,
        parts: Collection[str] | None = None,
    ) -> bool:
        """Overwrite the partitions in ``parts`` (default: all) with ``change(rows)``.

        Output rows that belong to other partitions are appended to them. If a concurrent writer
        commits first, the change is retried against its snapshot. Returns False without writing
        if all the given batches are already committed.
        """

        def plan_update(base: Snapshot) -> tuple[DataFrame, set[str]]:
            return change(self._rows(base.folders(parts))), base.folders(parts)

        return self._commit_once(plan_update, batches)

    def append(self, rows: DataFrame, *batches: Batch) -> bool:
        """Append rows once per batch, compacting the small recent folders of fragmented partitions
        in the same write. A row is rewritten only about as often as its folder doubles in size.
        """
        rows = rows.select(self.schema.names)

        def plan_append(base: Snapshot) -> tuple[DataFrame, set[str]]:
            to_compact = {
                folder
                for dirs in base.parts.values()
                for folder in self._worth_merging(dirs)
            }
            return (
                self.compacted(self._rows(to_compact).unionByName(rows))
                if to_compact
                else rows
            ), to_compact

        return self._commit_once(plan_append, batches)

    def compacted(self, rows: DataFrame) -> DataFrame:
        """Transform rows during compaction. The default implementation returns them unchanged."""
        return rows

    def unused_folders(self) -> list[str]:
        """List data folders not in the last two snapshots, for cleanup while the table is idle."""
        latest = self._latest()
        referenced_ids = _get_write_ids(
            latest.folders() | self._snapshot(latest.version - 1).folders()
        )
        data_dir = self.root / "data"
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced_ids
        ]

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the folders to compact once a partition reaches the folder limit.

        The selection starts at the oldest folder that is no larger than all newer ones combined,
        falling back to the last two folders.
        """
        if len(folders) < _MAX_FOLDERS_PER_PART:
            return []
        sizes = [(self.root / f"data/{folder}").content()[1] for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, -2) :]

    def _commit_once(
        self,
        plan: Callable[[Snapshot], tuple[DataFrame, set[str]]],
        batches: Collection[Batch],
    ) -> bool:
        """Commit unless the batches are already committed, retrying on write conflicts.

        ``plan`` returns the rows to write and the folders they replace.
        """
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            base = self._latest()
            if batches and all(map(base.includes, batches)):
                return False
            if self._commit(base, *plan(base), batches, gather=True):
                return True
        raise RuntimeError(f"other writers kept changing {self.root.path}")

    def _commit(
        self,
        base: Snapshot,
        rows: DataFrame,
        replaced_folders: Collection[str],
        batches: Collection[Batch],
        gather: bool,
    ) -> bool:
        write_id = uuid.uuid4().hex
        snapshot = base.following(
            replaced_folders, self._write(rows, write_id, gather), batches
        )
        staged_manifest = self.root / f"snapshots/_draft-{write_id}"
        staged_manifest.write_text(json.dumps(asdict(snapshot)))
        base_is_latest = max(self._versions(), default=0) == base.version
        if not (
            base_is_latest
            and staged_manifest.move_unless_taken(self._snapshot_file(snapshot.version))
        ):
            staged_manifest.remove()
            (self.root / f"data/{write_id}").remove()
            return False
        self._own_versions.append(snapshot.version)
        self._own_writes[write_id] = time.monotonic()
        self._expire_own(_get_write_ids(base.folders() | snapshot.folders()))
        return True

    def _write(self, rows: DataFrame, write_id: str, gather: bool) -> dict[str, str]:
        """Stage rows without exposing them to readers, and return the folder of each partition.

        ``gather`` adds a rebalance shuffle, which writes a small partition as one file and spreads
        a large one over many tasks. Rows read directly from a source span few partitions per task
        and do not need it.
        """
        folder = self.root / f"data/{write_id}"
        rows = rows.select([col(f.name).cast(f.dataType) for f in self.schema])
        if self.timed_by:
            rows = rows.withColumn(_STORED_SECOND_COLUMN, to_seconds(self.timed_by))
        if self.part_by is None:
            rows.write.parquet(folder.path)
            return {_DEFAULT_PARTITION: write_id}
        partitioned = rows.withColumn(
            _PARTITION_COLUMN, _to_partition_name(self.part_by)
        )
        if gather:
            partitioned = partitioned.hint("rebalance", _PARTITION_COLUMN)
        if self.timed_by:
            partitioned = partitioned.sortWithinPartitions(
                _PARTITION_COLUMN, _STORED_SECOND_COLUMN
            )
        partitioned.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        partition_dirs = [
            name for name in folder.names() if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            unquote(name.partition("=")[2]): f"{write_id}/{name}"
            for name in partition_dirs
        }

    def _expire_own(self, referenced_ids: set[str]) -> None:
        while len(self._own_versions) > _KEPT_SNAPSHOT_FILES:
            self._snapshot_file(self._own_versions.pop(0)).remove()
        now = time.monotonic()
        for write_id, last_used in list(self._own_writes.items()):
            if write_id in referenced_ids:
                self._own_writes[write_id] = now
            elif now - last_used >= self.keep_seconds:
                (self.root / f"data/{write_id}").remove()
                del self._own_writes[write_id]

    def _rows(self, folders: Collection[str]) -> DataFrame:
        return read_folders(self.spark, self._paths(folders), self.schema)

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [f"{self.root.path}/data/{folder}" for folder in sorted(folders)]

    def _versions(self) -> list[int]:
        names = (self.root / "snapshots").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _latest(self) -> Snapshot:
        return self._snapshot(max(self._versions(), default=0))

    def _snapshot(self, version: int) -> Snapshot:
        if version <= 0:
            return Snapshot()
        return Snapshot(**json.loads(self._snapshot_file(version).read_text()))

    def _snapshot_file(self, version: int) -> Location:
        return self.root / f"snapshots/{version:012d}.json"


def collect_partition_names(rows: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition names to the driver: one short string per day or month."""
    values = rows.select(partition_expr.alias(_PARTITION_COLUMN)).distinct()
    return {
        row[0]
        for row in values.select(_to_partition_name(col(_PARTITION_COLUMN))).collect()
    }


def _to_partition_name(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(_NULL_PARTITION))


def _get_write_ids(folders: Collection[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}
