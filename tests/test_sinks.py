"""Tests that sinks write atomically, are idempotent per batch, and delete only their own data."""

import sys
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, to_date, when

from tallyhouse.locations import Location
from tallyhouse.scratch import (
    materialize,
    materialize_and_clean_up,
    get_scratch_root,
    short_lived_steps,
)
from tallyhouse.operators import sizing
from tallyhouse.sinks import snapshots
from tallyhouse.sinks.folders import AppendTable, Batch, write_new
from tallyhouse.sinks.keyed import create_hbase_sink
from tallyhouse.sinks.logs import ChangeLog
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.streaming.state import SumLog, read_rows_since
from tests.checking import collect_sorted_rows
from tests.running import count_largest_task_rows, count_scanned_rows
from tests.shops import at


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df)]


def create_failing_df(spark):
    """Create a DataFrame whose last partition raises an error, to simulate a partial write."""
    value = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    return spark.range(100, numPartitions=4).select(value.alias("id"))


class TestFolders:
    def test_rejects_existing_directory_without_modifying_it(self, spark, tmp_path):
        (tmp_path / "mine").write_text("kept")
        with pytest.raises(FileExistsError):
            write_new(spark.range(1), str(tmp_path))
        assert [path.name for path in tmp_path.iterdir()] == ["mine"]

    def test_preserves_special_characters_in_column_names(self, spark, tmp_path):
        df = spark.range(1).select("id", "id").toDF("page.url", "it`s")
        assert write_new(df, f"{tmp_path}/out").columns == df.columns

    def test_failed_write_leaves_no_output(self, spark, tmp_path):
        with pytest.raises(PySparkException, match="disk full"):
            write_new(create_failing_df(spark), f"{tmp_path}/out")
        assert not (tmp_path / "out").exists()

    @pytest.mark.parametrize("has_context", [True, False])
    def test_move_does_not_overwrite_target(
        self, spark, tmp_path, monkeypatch, has_context
    ):
        if not has_context:
            monkeypatch.setattr(Location, "_file_context", lambda _: None)
        folder = Location(spark, tmp_path)
        for name in "ab":
            (folder / name).write_text(name)
        assert [(folder / name).move_unless_taken(folder / "c") for name in "ab"] == [
            True,
            False,
        ]
        assert (folder.names(), (folder / "c").read_text()) == (["b", "c"], "a")

    def test_append_is_idempotent_per_batch(self, spark, tmp_path):
        table = AppendTable(spark, f"{tmp_path}/a table", "id bigint")
        assert ids(table.read()) == []
        for batch in (
            Batch("a", 0),
            Batch("a", 0),
            Batch("a", 1),
            Batch("6/1 9:00", 0),
        ):
            table.append(spark.range(1), batch)
        assert ids(table.read()) == [0, 0, 0]

    def test_quarantine_accumulates_rows_and_counts_across_writes(
        self, spark, tmp_path
    ):
        quarantine = Quarantine(spark, str(tmp_path))
        assert [quarantine.keep("rows", spark.range(size)) for size in (2, 0, 1)] == [
            2,
            0,
            1,
        ]
        assert (quarantine.counts, ids(quarantine.read("rows"))) == (
            {"rows": 3},
            [0, 0, 1],
        )


def test_hbase_put_deletes_null_cells_and_flushes_before_close(monkeypatch):
    # The client package is mocked and the hostname is a placeholder.
    happybase = mock.MagicMock()
    monkeypatch.setitem(sys.modules, "happybase", happybase)
    with create_hbase_sink("gateway", "user_order").connect() as client:
        client.put(b"k", {b"cf1:age": b"", b"cf1:sex": None})
    calls = [(name.rpartition(".")[2], args) for name, args, _ in happybase.mock_calls]
    assert calls[-4:] == [
        ("put", (b"k", {b"cf1:age": b""})),
        ("delete", (b"k", [b"cf1:sex"])),
        ("__exit__", (None, None, None)),
        ("close", ()),
    ]


class TestScratch:
    def test_materialize_writes_to_shared_scratch_directory(self, spark):
        scratch_root = get_scratch_root(spark).removeprefix("file:")
        assert all(
            scratch_root in path for path in materialize(spark.range(3)).inputFiles()
        )

    def test_context_exit_deletes_only_data_materialized_inside_it(self, spark):
        retained_df = materialize(spark.range(1))
        with short_lived_steps():
            temp_file = Location(spark, materialize(spark.range(1)).inputFiles()[0])
            assert temp_file.exists()
        assert (temp_file.exists(), ids(retained_df)) == (False, [0])

    def test_result_is_readable_after_intermediate_cleanup(self, spark):
        intermediates = []
        result = materialize_and_clean_up(
            lambda: intermediates.append(materialize(spark.range(2)))
            or intermediates[0]
        )
        assert (
            Location(spark, intermediates[0].inputFiles()[0]).exists(),
            ids(result),
        ) == (False, [0, 1])

    def test_cluster_requires_shared_scratch_directory(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


class TestSnapshotTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda **options: SnapshotTable(
            spark, str(tmp_path), "id bigint", **options
        )

    def test_append_is_idempotent_across_restarts(self, spark, open_table):
        assert open_table().append(spark.range(2), Batch("w", -3))
        assert not open_table().append(spark.range(2), Batch("w", -3))
        assert not open_table().create(spark.range(9))
        assert ids(open_table().read()) == [0, 1]

    def test_partial_write_is_not_visible_and_retry_commits_once(
        self, spark, open_table
    ):
        table = open_table()
        table.create(spark.range(1))
        with pytest.raises(PySparkException, match="disk full"):
            table.append(create_failing_df(spark), Batch("w"))
        assert ids(table.read()) == [0]
        assert table.append(spark.range(5, 6), Batch("w"))
        assert ids(table.read()) == [0, 5]

    def test_reads_have_snapshot_isolation(self, spark, open_table):
        table = open_table()
        table.create(spark.range(2))
        snapshot_df = table.read()
        table.update(lambda df: df.select((col("id") + 10).alias("id")))
        assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])

    def test_update_rewrites_only_specified_partitions(self, spark, open_table):
        table = open_table(part_by=expr("concat('a:/', nullif(id % 3, 0))"))
        table.create(spark.range(6))
        assert table.parts() == ["a:/1", "a:/2", "none"]
        table.update(
            lambda _: spark.range(7, 9), parts=table.parts_of(spark.range(1, 2))
        )
        assert ids(table.read()) == [0, 2, 3, 5, 7, 8]
        assert [ids(df) for df in table.last_change()] == [[1, 4], [7, 8]]

    def test_update_retries_on_commit_conflict(self, spark, open_table):
        def add_row_with_concurrent_write(df):
            open_table().append(spark.range(5, 6), Batch("rival"))
            return df.unionByName(spark.range(1))

        open_table().update(add_row_with_concurrent_write, Batch("slow"))
        assert ids(open_table().read()) == [0, 5]

    def test_many_appends_are_compacted(self, spark, open_table, monkeypatch):
        monkeypatch.setattr(snapshots, "_MAX_FOLDERS_PER_PART", 2)
        table = open_table(part_by=lit("day"))
        for i in range(5):
            table.append(spark.range(i, i + 1))
        assert ids(table.read()) == [0, 1, 2, 3, 4]
        assert len(table.read().inputFiles()) <= 2

    def test_compaction_preserves_sum_log_totals(self, spark, tmp_path):
        table = SumLog(spark, str(tmp_path), "id bigint, n bigint", ["id"])
        with mock.patch.object(snapshots, "_MAX_FOLDERS_PER_PART", 2):
            for batch_id, expected_row_count in enumerate([1, 2, 1, 2], start=1):
                table.add(spark.range(1).withColumn("n", lit(1)), Batch("w", batch_id))
                assert collect_sorted_rows(table.sums_for(spark.range(1))) == [
                    (0, batch_id)
                ]
                assert table.read().count() == expected_row_count

    def test_writer_deletes_only_its_own_superseded_data(self, spark, open_table):
        open_table().create(spark.range(1))
        existing_df = open_table().read()
        table = open_table(keep_seconds=0)
        for _ in range(5):
            table.update(lambda df: df)
        assert ids(existing_df) == ids(table.read()) == [0]
        assert len((table.root / "data").names()) == 3
        assert [
            folder in existing_df.inputFiles()[0] for folder in table.unused_folders()
        ] == [True]

    def test_snapshot_remains_readable_after_rapid_commits(
        self, spark, open_table, monkeypatch
    ):
        monkeypatch.setattr(snapshots, "_KEPT_SNAPSHOT_FILES", 2)
        table = open_table()
        table.create(spark.range(1))
        snapshot_df = table.read()
        for _ in range(4):
            table.update(lambda _: spark.range(5, 6))
        assert (ids(snapshot_df), len((table.root / "snapshots").names())) == ([0], 2)

    def test_compacts_small_files_without_rewriting_large_files(
        self, spark, open_table, monkeypatch
    ):
        monkeypatch.setattr(snapshots, "_MAX_FOLDERS_PER_PART", 3)
        table = open_table(part_by=lit("day"))
        table.append(spark.range(50_000))
        large_files = set(table.read().inputFiles())
        for _ in range(6):
            table.append(spark.range(1))
        files = set(table.read().inputFiles())
        assert large_files < files and len(files - large_files) <= 2
        assert table.read().count() == 50_006


def test_change_log_returns_latest_entries_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS_PER_PART", 2)
    log = ChangeLog(spark, str(tmp_path), "id bigint", lit("day"))
    log.replace(spark.range(0), spark.range(3), Batch("w", -1))
    for i in range(3):
        log.replace(log.current(), spark.range(i + 1, i + 4), Batch("w", i))
        assert collect_sorted_rows(log.last_entries()) == [(i, -1), (i + 3, 1)]
    assert ids(log.current()) == [3, 4, 5]


@pytest.mark.parametrize("size", [500, 2000])
def test_change_log_merge_limits_rows_per_task(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    log = ChangeLog(spark, str(tmp_path), "id bigint", lit("day"))
    log.replace(spark.range(0), spark.range(size), Batch("w", 0))
    assert count_largest_task_rows(log.last_entries()) <= 150
    log.replace(log.current(), spark.range(1, size + 1), Batch("w", 1))
    assert collect_sorted_rows(log.last_entries()) == [(0, -1), (size, 1)]
    assert ids(log.current()) == list(range(1, size + 1))
    assert count_largest_task_rows(log.current()) <= 150


class TestTimedTables:
    @staticmethod
    def table(spark, folder, timed_by="at"):
        schema = "id bigint, at timestamp_ntz"
        return SnapshotTable(
            spark, str(folder), schema, to_date("at"), timed_by=timed_by
        )

    @staticmethod
    def half_seconds(spark, count):
        timestamp_expr = f"TIMESTAMP_NTZ '{at(0)}' + id * INTERVAL '0.5' SECOND AS at"
        return spark.range(count).selectExpr("id", timestamp_expr).orderBy(F.hash("id"))

    def test_scan_skips_earlier_rows_in_same_file(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        table.append(self.half_seconds(spark, 150_000))
        recent_df = read_rows_since(table, str(at(74_998.5)))
        assert count_scanned_rows(recent_df) <= 20_000
        assert ids(recent_df) == [149_997, 149_998, 149_999]

    def test_time_filter_reads_rows_written_without_seconds_column(
        self, spark, tmp_path
    ):
        self.table(spark, tmp_path, timed_by=None).append(self.half_seconds(spark, 5))
        assert ids(read_rows_since(self.table(spark, tmp_path), str(at(1.5)))) == [3, 4]
