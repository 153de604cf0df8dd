"""Tests for syncing an order table with a directory tree. Malformed lines are synthetic."""

import json
import os
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cli import main
from tallyhouse.plans.ingest.folder_sync import SyncedOrderTable
from tallyhouse.plans.ingest.typed_tables import typed_orders
from tallyhouse.sources import text_files
from tests.checking import collect_sorted_rows
from tests.shops import write_csv_files

FOLDERS = ("dt=1", "dt=2", "dt=3", "plain/deeper", "a b+[c]%20é")


def write_orders(folder, *uids):
    write_csv_files(
        folder,
        part=["header", *(f"{uid},2024-06-01,5,1,c,1" for uid in uids), "cut,off"],
    )


def assert_matches_full_load(table, tree):
    expected_df = typed_orders(text_files.read_lines(table.spark, str(tree), str(tree)))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)


@pytest.fixture
def tree(tmp_path):
    for folder in FOLDERS:
        write_orders(tmp_path / "tree" / folder, "u", "u")
    return tmp_path / "tree"


@pytest.fixture
def table(spark, tmp_path, tree, quarantine):
    table = SyncedOrderTable(spark, f"{tmp_path}/table")
    assert table.sync(str(tree), quarantine) == {
        "loaded": 5,
        "unchanged": 0,
        "dropped": 0,
    }
    return table


def test_sync_detects_all_change_types_without_rewriting_data(
    table, tree, quarantine, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(text_files, "_PATH_BUCKETS", 1)
    files_before = set(table.loads.read().inputFiles())
    (tree / "dt=1/part.csv").unlink()
    (tree / "dt=2/part.csv").write_text("")
    write_orders(tree / FOLDERS[-1], "v", "w")
    write_orders(tree / "dt=4", "new")
    assert table.sync(str(tree), quarantine) == {
        "loaded": 2,
        "unchanged": 2,
        "dropped": 2,
    }
    assert_matches_full_load(table, tree)
    assert files_before < set(table.loads.read().inputFiles())
    assert quarantine.counts == {"lines": 7}


def test_unchanged_files_are_not_opened(spark, tree):
    # This is not a valid gzip file, so any attempt to read it would fail.
    (tree / "dt=1/unreadable.gz").write_text("made up")
    changed_files = text_files.list_file_metadata(spark, str(tree)).filter(
        "file_name = 'dt=1/part.csv'"
    )
    assert text_files.read_lines_from_files(changed_files, str(tree)).count() == 4


def test_failed_sync_leaves_table_unchanged_and_compaction_removes_orphan_rows(
    table, tree, tmp_path, quarantine, capsys
):
    rows_before = collect_sorted_rows(table.read())
    write_orders(tree / "dt=1", "changed")
    with pytest.raises(AnalysisException):
        table.sync(f"{tree}-misspelt", quarantine)
    with mock.patch.object(table.files, "update", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.sync(str(tree), quarantine)
    assert collect_sorted_rows(table.read()) == rows_before

    path_args = f"--root {tree} --table {tmp_path}/table --quarantine {quarantine.path}"
    main(f"sync-orders {path_args} --compact".split())
    assert json.loads(capsys.readouterr().out)["files"]["loaded"] == 1
    assert_matches_full_load(table, tree)
    assert table.loads.read().count() == 9
