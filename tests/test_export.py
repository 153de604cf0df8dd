"""Tests for exporting files and tables to the wide-column store. Malformed lines are synthetic."""

import json
import uuid
from contextlib import contextmanager
from itertools import pairwise, product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.operators.cells import (
    CELL_COLUMNS,
    CELL_KEY,
    get_latest_cells,
    to_rows,
    to_sorted_cells,
)
from tallyhouse.plans.export.cell_files import export_files
from tallyhouse.plans.export.pairs import (
    filter_orders_with_valid_keys,
    join_users_to_orders,
    with_rowkeys,
    write_joined,
)
from tallyhouse.plans.export.puts import (
    PUT_ROWS_SCHEMA,
    put_user_orders,
    build_deduplicated_puts,
)
from tallyhouse.plans.store.category_index import (
    INDEX_SORT_COLUMNS,
    scan_by_category,
    write_category_index,
)
from tallyhouse.plans.store.loads import CellTable
from tallyhouse.plans.store.reads import scan_range
from tallyhouse.plans.store.user_changes import write_with_user_updates
from tallyhouse.sinks.keyed import StoreClientSink, KeyedTable
from tallyhouse.sources.tables import (
    CELLS_SCHEMA,
    ORDERS_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
    read_table,
    read_tables,
)
from tallyhouse.sources.text_files import read_lines
from tests.checking import collect_sorted_rows
from tests.shops import at, create_df, write_csv_files

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def users_and_orders(spark, odd_tables):
    return read_tables(spark, odd_tables, "t_user", "t_order")


@pytest.fixture
def stored_cells(spark, odd_tables):
    return read_table(spark, odd_tables, "stored_cells")


def read_rows_per_file(paths, *columns) -> list[list[tuple]]:
    """Read the given columns from each non-empty Parquet file, preserving row order."""
    tables = [pq.read_table(urlparse(str(path)).path) for path in sorted(paths)]
    return [
        list(zip(*[t[name].to_pylist() for name in columns]))
        for t in tables
        if t.num_rows
    ]


def assert_files_in_key_order(cells):
    assert all(
        keys == sorted(keys)
        for keys in read_rows_per_file(cells.inputFiles(), *CELL_KEY)
    )


def test_export_writes_sorted_bytes_in_disjoint_key_ranges(spark, tmp_path, quarantine):
    uids = ["u", "u 1", "u-1", "2", "10", "～", "\U0001f600"]
    user_lines = [f"{uid},30,,2024-01-01,5" for uid in uids] + ["u,30,F,2024-01-01,"]
    order_lines = [f"{uid},2024-01-0{day},1,1,c,0" for uid, day in product(uids, "112")]
    users = read_lines(spark, write_csv_files(tmp_path / "users", a=user_lines))
    orders = read_lines(
        spark, write_csv_files(tmp_path / "orders", a=["header", *order_lines, ""])
    )

    result = export_files(users, orders, f"{tmp_path}/cells", quarantine)

    rows_per_file = read_rows_per_file(
        (tmp_path / "cells").glob("*.parquet"), *CELL_COLUMNS
    )
    cells = sum(rows_per_file, [])
    assert (result.count, len(cells), quarantine.counts) == (21, 210, {"lines": 2})
    assert cells[0] == (
        b"10-2024-01-01-000000000",
        b"cf1",
        b"active_date",
        b"2024-01-01",
    )
    assert cells == sorted(cells)
    assert len(rows_per_file) > 1 and all(
        prev[-1][0] < curr[0][0] for prev, curr in pairwise(rows_per_file)
    )
    with pytest.raises(FileExistsError):
        export_files(users, orders, f"{tmp_path}/cells", quarantine)


def test_join_is_written_in_lexicographic_order_and_registers_views(
    spark, tmp_path, users_and_orders
):
    joined_df = write_joined(*users_and_orders, f"{tmp_path}/joined")
    keys = sum(read_rows_per_file(joined_df.inputFiles(), "uid", "buy_time"), [])
    assert keys == collect_sorted_rows(
        spark.sql("SELECT uid, buy_time FROM t_user JOIN t_order USING (uid)")
    )


def test_reports_rowkey_padding_overflow(users_and_orders, quarantine, caplog):
    users, orders = users_and_orders
    joined_df = join_users_to_orders(
        users, filter_orders_with_valid_keys(orders, quarantine)
    )
    assert quarantine.counts == {
        "orders": orders.filter("uid IS NULL OR buy_time IS NULL").count()
    }
    assert not with_rowkeys(joined_df, start=10**9 - joined_df.count()).outgrew_padding
    assert with_rowkeys(joined_df, start=10**9 - joined_df.count() + 1).outgrew_padding
    assert "outgrow 9 digits" in caplog.text


class TestPuts:
    @pytest.mark.parametrize("copies", [1, 10, 11, 120])
    def test_deduplicated_puts_match_sequential_puts(self, spark, copies):
        users = [(uid, age, "F", "d", "l") for uid in ("a", "a-1") for age in (9, 10)]
        buy_times = ["", "1", "1", "11", "111", "10", "1-1", "7x"]
        orders = [
            (uid, buy_time, str(price), "1", "c", "0")
            for uid, (price, buy_time) in product(("a", "a-1"), enumerate(buy_times))
        ]
        pairs = sorted(
            (u[0], o[1], u[1], o[2]) for u, o in product(users, orders) if u[0] == o[0]
        )
        expected = {}
        for pair, copy_index in product(pairs, range(copies)):
            key = f"{pair[0]}-{pair[1]}{copy_index}"
            expected[key] = (*pair, expected.get(key, [0])[-1] + 1)

        puts = build_deduplicated_puts(
            create_df(spark, USERS_SCHEMA, users),
            create_df(spark, ORDERS_SCHEMA, orders),
            copies,
        )
        actual_df = puts.select(
            "rowkey", "cf1.uid", "cf1.buy_time", "cf1.age", "cf1.price", "puts"
        )
        assert collect_sorted_rows(actual_df) == sorted(
            (key, *row) for key, row in expected.items()
        )

    def test_retried_write_is_idempotent(
        self, spark, tmp_path, users_and_orders, quarantine
    ):
        table = KeyedTable(spark, f"{tmp_path}/table", PUT_ROWS_SCHEMA)
        put_user_orders(*users_and_orders, table, quarantine, copies=2)
        initial_rows = table.read().orderBy("rowkey").collect()
        put_user_orders(*users_and_orders, table, quarantine, copies=1)
        assert table.read().orderBy("rowkey").collect() == initial_rows

    def test_client_receives_complete_rows_as_bytes(self, spark, tmp_path, quarantine):
        class RecordingClient(list):
            def put(self, rowkey, cells):
                age, sex = cells[b"cf1:age"], cells[b"cf1:sex"]
                self.append([rowkey.decode(), len(cells), age.decode(), sex])

        @contextmanager
        def connect():
            yield (client := RecordingClient())
            Path(tmp_path, f"{uuid.uuid4()}.json").write_text(json.dumps(client))

        users = create_df(spark, USERS_SCHEMA, [("u", 30, None, "d", "l")])
        orders = create_df(spark, ORDERS_SCHEMA, [("u", "t", "1", "1", "c", "0")])
        put_user_orders(users, orders, StoreClientSink(connect), quarantine, copies=2)
        puts = [
            put
            for path in tmp_path.glob("*.json")
            for put in json.loads(path.read_text())
        ]
        assert sorted(puts) == [["u-t0", 10, "30", None], ["u-t1", 10, "30", None]]

    def test_client_error_fails_job(self, users_and_orders, quarantine):
        def connect():
            raise ConnectionError("store is down")

        with pytest.raises(Py4JJavaError, match="store is down"):
            put_user_orders(
                *users_and_orders, StoreClientSink(connect), quarantine, copies=1
            )


class TestCellTable:
    def test_load_is_atomic_and_idempotent(
        self, spark, tmp_path, users_and_orders, stored_cells
    ):
        users, orders = users_and_orders
        export_df = to_sorted_cells(
            with_rowkeys(
                join_users_to_orders(users, filter_orders_with_valid_keys(orders))
            ).rows
        )
        table = CellTable(spark, f"{tmp_path}/table", earlier=stored_cells)
        assert table.load(export_df, "first")
        snapshot_df = table.read()
        loaded_rows = collect_sorted_rows(table.read())
        assert_files_in_key_order(snapshot_df)

        assert not CellTable(spark, f"{tmp_path}/table").load(export_df, "first")
        assert collect_sorted_rows(table.read()) == loaded_rows
        assert table.load(export_df, "the same cells under another name")
        latest_cells = collect_sorted_rows(
            get_latest_cells(snapshot_df).select(*CELL_COLUMNS)
        )
        assert (
            collect_sorted_rows(get_latest_cells(table.read()).select(*CELL_COLUMNS))
            == latest_cells
        )
        table.compact()
        assert collect_sorted_rows(table.read().select(*CELL_COLUMNS)) == latest_cells
        assert collect_sorted_rows(snapshot_df) == loaded_rows

    def test_small_load_preserves_existing_files_and_versions(
        self, spark, tmp_path, stored_cells
    ):
        cell = create_df(spark, CELLS_SCHEMA, [("new", "cf1", "age", "1", None)])
        CellTable(spark, f"{tmp_path}/table", earlier=stored_cells).load(cell, "first")
        table = CellTable(spark, f"{tmp_path}/table")
        files_before = set(table.read().inputFiles())
        table.load(cell, "second")
        files_after = set(table.read().inputFiles())
        assert (
            files_before < files_after
            and spark.read.parquet(*files_after - files_before).count() == 1
        )
        assert collect_sorted_rows(
            table.read().filter("rowkey != 'new'")
        ) == collect_sorted_rows(stored_cells)

    def test_load_overwrites_only_matching_keys_even_if_future_dated(
        self, spark, tmp_path
    ):
        future_timestamp = at(10**11)
        columns = [("cf1", "age"), ("cf1", "sex"), ("cf2", "age")]
        existing_cells = create_df(
            spark,
            CELLS_SCHEMA,
            [("k", *column, "old", future_timestamp) for column in columns],
        )
        table = CellTable(spark, f"{tmp_path}/table", existing_cells)
        table.load(
            create_df(spark, CELLS_SCHEMA, [("k", "cf1", "age", "new", None)]), "export"
        )
        assert [
            cell[3] for cell in collect_sorted_rows(get_latest_cells(table.read()))
        ] == ["new", "old", "old"]

    def test_append_missing_is_idempotent(
        self, spark, tmp_path, users_and_orders, stored_cells, quarantine
    ):
        table = CellTable(spark, f"{tmp_path}/table", earlier=stored_cells)
        result = table.append_missing(*users_and_orders, quarantine)
        rows_after_append = collect_sorted_rows(table.read())
        assert collect_sorted_rows(
            table.read().join(result.rows, "rowkey", "left_anti")
        ) == collect_sorted_rows(stored_cells)
        appended_keys = table.read().join(result.rows, "rowkey").select("rowkey")
        assert appended_keys.distinct().count() == result.count
        assert_files_in_key_order(table.read())
        assert table.append_missing(*users_and_orders, quarantine).count == 0
        assert collect_sorted_rows(table.read()) == rows_after_append


def test_adjacent_range_scans_cover_table(stored_cells):
    bounds = [None, "0-2024-01-09", "u", None]
    scans = [
        collect_sorted_rows(scan_range(stored_cells, *key_range).drop("versions"))
        for key_range in pairwise(bounds)
    ]
    assert all(scans) and sum(scans, []) == collect_sorted_rows(
        get_latest_cells(stored_cells)
    )


@pytest.mark.parametrize("keys_in_scan", [0, 2000])
def test_category_index_is_sorted_and_matches_full_scan(
    spark, tmp_path, stored_cells, monkeypatch, keys_in_scan
):
    monkeypatch.setattr(
        "tallyhouse.plans.store.category_index._MAX_KEYS_IN_SCAN", keys_in_scan
    )
    index = write_category_index(stored_cells, f"{tmp_path}/index")
    entries = sum(read_rows_per_file(index.inputFiles(), *INDEX_SORT_COLUMNS), [])
    assert entries == sorted(entries)
    category, day, _ = entries[len(entries) // 2]
    actual = collect_sorted_rows(
        scan_by_category(stored_cells, index, category, day, f"{day} ")
    )
    rows = to_rows(stored_cells)
    assert (
        actual
        == collect_sorted_rows(
            rows.filter((rows.cate_id == category) & (rows.buy_time == day))
        )
        != []
    )


class TestUserChanges:
    def test_applying_updates_is_idempotent(
        self, spark, tmp_path, odd_tables, stored_cells
    ):
        updates = read_table(spark, odd_tables, "user_updates")
        updated_cells = write_with_user_updates(
            stored_cells, updates, f"{tmp_path}/once"
        )
        assert_files_in_key_order(updated_cells)
        assert collect_sorted_rows(
            write_with_user_updates(updated_cells, updates, f"{tmp_path}/twice")
        ) == collect_sorted_rows(updated_cells)

    def test_deletion_removes_all_versions_of_row(self, spark, tmp_path):
        cells = [
            ("now u", "cf1", "uid", "v", at(0)),
            ("now u", "cf1", "uid", "u", at(1)),
            ("now u", "cf2", "note", "x", at(0)),
            ("now v", "cf1", "uid", "u", at(0)),
            ("now v", "cf1", "uid", "v", at(1)),
        ]
        deletion = create_df(
            spark, USER_UPDATES_SCHEMA, [(1, "u", at(5), True, None, None, None, None)]
        )
        updated_cells = write_with_user_updates(
            create_df(spark, CELLS_SCHEMA, cells), deletion, f"{tmp_path}/t"
        )
        assert collect_sorted_rows(updated_cells) == cells[-1:]
