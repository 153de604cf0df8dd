"""End-to-end CLI tests, from text files to stored results. Malformed lines are synthetic."""

import json
import shutil
import threading
import time
import uuid

import pytest

from tallyhouse.cli import main, streams
from tallyhouse.plans.export.cell_files import read_cell_files, user_order_export
from tallyhouse.plans.export.puts import PUT_ROWS_SCHEMA
from tallyhouse.plans.ingest.publishing import publish_click_order_files
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sources.messages import labelled
from tallyhouse.sources.topics import FolderTopic
from tests.checking import (
    assert_same_rows,
    compute_expected_result,
    collect_sorted_rows,
    select,
)
from tests.shops import at, write_csv_files, write_tables

FILE_ARGS = "--clicks @/clicks --orders @/orders"
USER_ARGS = "--users @/tables/t_user.parquet"
UPDATE_ARGS = "--updates @/tables/user_updates.parquet"
EXPECTED_TOTALS = [("buy+0", "3.00"), ("buy+30", "10.00"), ("click+p1", "2")]


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a directory of test inputs and captures stdout."""
    write_csv_files(tmp_path / "users", a=["u,30,F,2024-01-01,5", "cut,off"])
    write_csv_files(
        tmp_path / "orders",
        a=["header", "u,2024-06-01,10.50,2,c,0.5", "v,never,3,1,c,0"],
    )
    write_csv_files(tmp_path / "clicks", a=["header", f"u,{at(0)},p1", f"v,{at(9)},p1"])
    write_tables(
        tmp_path / "tables",
        t_user=[("u", 30, "F", "2024-01-01", "5")],
        t_order=[("u", "2024-06-01", "1", "1", "c", "0")],
        user_updates=[(1, "v", at(0), False, 41, "M", None, None)],
        stored_cells=[("v-t-000000006", "cf1", "uid", "v", at(0))],
        stored_totals=[("click+p1", "40")],
    )

    def run(command_line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run


@pytest.fixture
def published(command):
    stdout = command(
        f"publish {FILE_ARGS} --quarantine @/q --topic-folder @/t --echo 1"
    )
    assert "u,10.50,0.5" in stdout or "v,3,0" in stdout
    return f"--topic-folder @/t {USER_ARGS}"


def test_export_load_and_scan(command):
    export_cmd = (
        "export --users @/users --orders @/orders --output @/cells --quarantine @/q"
    )
    report = json.loads(command(export_cmd))
    assert report == {"rows": 1, "outgrew_padding": False, "rejected": {"lines": 1}}
    with pytest.raises(FileExistsError):
        command(export_cmd)
    load_reports = [
        json.loads(command("load --export @/cells --table @/store")) for _ in range(2)
    ]
    assert load_reports == [{"loaded": True}, {"loaded": False}]
    assert (
        command("scan --table @/store --start u-").count("u-2024-06-01-000000000") == 10
    )

    command(export_cmd.replace("@/cells", "@/again"))
    command("load --export @/again --table @/store")
    assert [json.loads(command("compact --table @/store")) for _ in range(2)] == [
        {"cells": 10}
    ] * 2
    assert len(json.loads(command("unused-folders --table @/store"))["folders"]) == 2


def test_append_put_and_user_updates(spark, tmp_path, command):
    source_args = f"{USER_ARGS} --orders @/tables/t_order.parquet --quarantine @/q"
    append_cmd = (
        f"append {source_args} --table @/store --earlier @/tables/stored_cells.parquet"
    )
    assert [json.loads(command(append_cmd))["rows"] for _ in range(2)] == [1, 0]
    assert command("scan --table @/store").count("u-2024-06-01-000000007") == 10
    update_report = command(
        f"apply-user-updates --table @/store {UPDATE_ARGS} --output @/updated"
    )
    assert json.loads(update_report) == {"cells": 13}
    command(f"put {source_args} --table @/puts")
    assert KeyedTable(spark, f"{tmp_path}/puts", PUT_ROWS_SCHEMA).read().count() == 1000


def test_ingest(spark, tmp_path, command):
    users_report = command(
        "ingest-users --files @/users --table @/typed-users --quarantine @/q"
    )
    orders_report = command(
        "ingest-orders --files @/orders --table @/typed-orders --quarantine @/q"
    )
    command(
        "ingest-clicks --files @/clicks --folder @/job --once --output @/typed-clicks"
    )
    assert [json.loads(report)["rows"] for report in (users_report, orders_report)] == [
        1,
        2,
    ]
    assert spark.read.parquet(f"{tmp_path}/typed-clicks").count() == 2


def test_writes_totals_to_database(tmp_path, command, published):
    jdbc_config = {
        "url": f"jdbc:derby:memory:c{uuid.uuid4().hex}",
        "properties": {"create": "true"},
    }
    (tmp_path / "db.json").write_text(json.dumps(jdbc_config))
    command(f"totals --folder @/job --database @/db.json {published} --once")
    assert "10.00" in command("show-totals --database @/db.json --key buy+30")


def test_streaming_jobs_consume_required_topics(spark, tmp_path, command, published):
    for name in ("sessions", "enrichment", "archive"):
        command(f"follow {name} --folder @/{name} {published} --once")
    command("count-clicks --folder @/counts --topic-folder @/t --start earliest --once")
    command(
        f"changing-ages --folder @/ages {UPDATE_ARGS} {published} --once --output @/out"
    )
    assert streams.ClickSessions(spark, f"{tmp_path}/sessions").result().count() == 2
    assert spark.read.parquet(f"{tmp_path}/enrichment/orders").count() == 2
    assert spark.read.parquet(f"{tmp_path}/archive/messages").count() == 4
    assert collect_sorted_rows(
        streams.ClicksFromOffset(spark, f"{tmp_path}/counts").result()
    ) == [("p1", 2)]
    totals_by_age = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(totals_by_age) == [(30, 1, 10), (41, 1, 3)]


def test_runs_job_by_name_with_parameters(command):
    report = command(
        "run user_order_put_load --data @/tables --output @/out --set copies=12"
    )
    assert json.loads(report) == {"rows": 12}
    with pytest.raises(SystemExit, match="copies"):
        command("run user_order_put_load --data @/tables --set kopies=12")


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        ("buyer_segments", "segments"),
        ("buyer_age_estimates", "ages"),
        ("repeat_purchase_scores", "repeat-purchase"),
    ],
)
def test_saved_model_scores_buyers(command, job, kind):
    command(f"run {job} --data @/tables --set folder=@/model")
    report = command(f"score {kind} --model @/model --data @/tables --output @/out")
    assert json.loads(report) == {"rows": 1}


def test_text_file_results_match_line_table_results(
    spark, tmp_path, command, settings, sample_tables
):
    for table in ("user_lines", "order_lines", "click_lines"):
        query = f"SELECT file_name, list(line_text ORDER BY line_no) FROM {table} GROUP BY 1"
        write_csv_files(tmp_path / table, **dict(select(sample_tables, query)))
    settings("spark.sql.files.maxPartitionBytes", "20k")
    order_args = "--orders @/order_lines --quarantine @/q"

    command(f"export --users @/user_lines {order_args} --output @/cells")
    cells = read_cell_files(spark, f"{tmp_path}/cells")
    assert_same_rows(cells, compute_expected_result(user_order_export, sample_tables))

    command(f"publish --clicks @/click_lines {order_args} --topic-folder @/t")
    topics = [
        FolderTopic(spark, f"{tmp_path}/t/{name}").read()
        for name in ("t_click", "t_order")
    ]
    published_df = labelled(*topics).select("topic", "msg_key", "msg_value")
    assert_same_rows(
        published_df, compute_expected_result(publish_click_order_files, sample_tables)
    )
