"""Tests for loading, publishing and auditing text files. Malformed lines are synthetic."""

import pytest

from tallyhouse.plans.audits.files import write_malformed_lines
from tallyhouse.plans.ingest.publishing import order_messages, publish_files
from tallyhouse.plans.ingest.typed_tables import (
    load_order_files,
    load_order_folder,
    load_user_files,
    open_order_table,
)
from tallyhouse.sources.feeds import CLICK_FEED, ORDER_FEED
from tallyhouse.sources.tables import LINES_SCHEMA, read_table
from tallyhouse.sources.text_files import read_lines, stream_lines
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming.landing.clicks import ClickIngest
from tests.checking import collect_sorted_rows
from tests.shops import create_df, write_csv_files


def create_lines_with_headers(spark, **files):
    rows = [
        (name, *line)
        for name, line_texts in files.items()
        for line in enumerate(["head", *line_texts], 1)
    ]
    return create_df(spark, LINES_SCHEMA, rows)


def test_every_user_line_is_loaded_or_quarantined(
    spark, tmp_path, odd_tables, quarantine
):
    lines = read_table(spark, odd_tables, "user_lines")
    users = load_user_files(lines, f"{tmp_path}/users", quarantine)
    assert users.count() + quarantine.counts["lines"] == lines.count()


def test_reloading_file_replaces_only_its_rows(spark, tmp_path, quarantine):
    def load_and_collect(**dates_by_file):
        files = {
            name: [f"u,{d},1,1,c,0" for d in dates]
            for name, dates in dates_by_file.items()
        }
        loaded_df = load_order_files(
            create_lines_with_headers(spark, **files), table, quarantine
        )
        return collect_sorted_rows(loaded_df.selectExpr("file_name", "month(buy_date)"))

    table = open_order_table(spark, f"{tmp_path}/orders")
    load_and_collect(
        a=["2024-01-05", "never"], b=["2024-01-06", "2024-02-01"], c=["2024-03-01"]
    )
    assert table.parts() == ["2024-01-01", "2024-02-01", "2024-03-01", "none"]
    february_files = set(table.read(["2024-02-01"]).inputFiles())

    assert load_and_collect(a=["2024-02-09"], c=[]) == [("a", 2), ("b", 1), ("b", 2)]
    assert february_files < set(table.read().inputFiles())


class TestSubfoldersThatRepeatAFileName:
    @pytest.fixture
    def root(self, tmp_path):
        for uid, subdir in enumerate(["dt=1", "dt=2", "plain/deeper"]):
            write_csv_files(
                tmp_path / "in" / subdir, part=["header", f"{uid},2024-01-01,1,1,c,0"]
            )
        return f"{tmp_path}/in"

    def test_every_line_has_unique_key(self, spark, tmp_path, root, quarantine):
        expected_keys = [
            (f"{subdir}/part.csv", 2) for subdir in ("dt=1", "dt=2", "plain/deeper")
        ]
        for df in (
            load_user_files(
                read_lines(spark, root, root), f"{tmp_path}/users", quarantine
            ),
            load_order_folder(
                root, open_order_table(spark, f"{tmp_path}/orders"), quarantine, root
            ),
            ClickIngest(spark, f"{tmp_path}/clicks").catch_up(
                stream_lines(spark, root, root=root)
            ),
        ):
            assert (
                collect_sorted_rows(df.select("file_name", "line_no")) == expected_keys
            )
        partition_offsets = order_messages(read_lines(spark, root)).select(
            "partition_id", "msg_offset"
        )
        assert partition_offsets.distinct().count() == 3

    def test_reloading_or_emptying_one_file_preserves_others(
        self, spark, tmp_path, root, quarantine
    ):
        def load_and_collect_uids(folder):
            return [
                uid
                for (uid,) in collect_sorted_rows(
                    load_order_folder(folder, table, quarantine).select("uid")
                )
            ]

        table = open_order_table(spark, f"{tmp_path}/orders")
        second_dir = tmp_path / "in/dt=2"
        assert load_and_collect_uids(root) == ["0", "1", "2"]
        assert load_and_collect_uids(
            write_csv_files(second_dir, part=["header", "9,2024-02-01,1,1,c,0"])
        ) == ["0", "2", "9"]
        assert load_and_collect_uids(write_csv_files(second_dir, part=[])) == ["0", "2"]


def test_failed_delivery_can_be_retried_without_duplicates(spark, tmp_path, quarantine):
    class FailingTopic:
        def publish(self, messages, batch):
            raise ConnectionError("broker is down")

    lines = create_lines_with_headers(
        spark, a=["u,t,p,x", "u,t"]
    ), create_lines_with_headers(spark, a=["u,d,9,2,c,1"])
    click_topic = FolderTopic(spark, f"{tmp_path}/c")
    order_topic = FolderTopic(spark, f"{tmp_path}/o")
    with pytest.raises(ConnectionError):
        publish_files(
            *lines, click_topic, FailingTopic(), quarantine, delivery="monday"
        )
    assert quarantine.counts == {"lines": 1}

    publish_files(*lines, click_topic, order_topic, quarantine, delivery="monday")
    published_df = (
        click_topic.read().union(order_topic.read()).select("msg_key", "msg_value")
    )
    assert collect_sorted_rows(published_df) == [("u", "t,p"), ("u", "u,9,1")]


def test_malformed_lines_are_counted_by_feed_and_reason(spark, tmp_path):
    lines_by_feed = {
        CLICK_FEED: create_lines_with_headers(spark, a=["", ",,", "u,t,", "u,t,p"]),
        ORDER_FEED: create_lines_with_headers(spark, a=["u,d,N/A,1,c,0"]),
    }
    assert write_malformed_lines(lines_by_feed, f"{tmp_path}/table")[1] == {
        ("click", "blank"): 2,
        ("click", "too_few_fields"): 1,
        ("order", "bad_amount"): 1,
    }
