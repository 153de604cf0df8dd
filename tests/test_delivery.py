"""Tests for publishing files with delivery receipts. Malformed lines are synthetic."""

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tallyhouse.cli import main
from tallyhouse.plans.ingest.publishing import click_messages
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import labelled
from tallyhouse.sources.tables import LINES_SCHEMA
from tallyhouse.sources.text_files import stream_lines
from tallyhouse.sources.topics import FolderTopic, to_kafka_records
from tallyhouse.streaming.landing.delivery import FileDelivery
from tests.checking import collect_sorted_rows
from tests.shops import create_df, write_csv_files


@pytest.fixture
def delivery(spark, tmp_path):
    topics = [
        FolderTopic(spark, f"{tmp_path}/topics/{name}") for name in ("clicks", "orders")
    ]
    return FileDelivery(spark, f"{tmp_path}/job", *topics)


def create_labelled_lines(spark, clicks, orders):
    return labelled(
        create_df(spark, LINES_SCHEMA, clicks), create_df(spark, LINES_SCHEMA, orders)
    )


def test_nested_files_are_delivered_once_with_receipts(spark, tmp_path):
    path_args = (
        "--clicks @/c --orders @/o --root @ --folder @/job --topic-folder @/topics"
    )
    argv = f"deliver {path_args} --click-topic views --once".replace(
        "@", str(tmp_path)
    ).split()
    write_csv_files(
        tmp_path / "c/dt=1", a=["header", "u,t,é", ",t,p", "u,t,p", "cut,off"]
    )
    write_csv_files(tmp_path / "o", a=["header"])
    main(argv)
    write_csv_files(tmp_path / "c/later", a=["header", "u,t,p"])
    main([*argv, "--output", f"{tmp_path}/receipts"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/receipts")) == [
        ("t_click", "c/dt=1/a.csv", 3, 2, 10, 4, 1),
        ("t_click", "c/later/a.csv", 1, 1, 3, 2, 0),
        ("t_order", "o/a.csv", 0, 0, 0, None, 0),
    ]
    assert FolderTopic(spark, f"{tmp_path}/topics/views").read().count() == 4


def test_topic_failure_fails_job_and_retry_skips_published_topic(spark, tmp_path):
    clicks_dir = write_csv_files(tmp_path / "c", a=["header", "u,t,p"])
    orders_dir = write_csv_files(tmp_path / "o", a=["header", "u,d,5,1,c,0"])
    lines = labelled(stream_lines(spark, clicks_dir), stream_lines(spark, orders_dir))
    healthy_topic = mock.Mock()
    failing_topic = mock.Mock()
    failing_topic.publish.side_effect = [OSError("broker down"), None]
    job = FileDelivery(spark, f"{tmp_path}/job", healthy_topic, failing_topic)
    with pytest.raises(StreamingQueryException, match="broker down"):
        job.catch_up(lines)
    assert collect_sorted_rows(job.result().select("topic")) == [("t_click",)]
    assert collect_sorted_rows(job.catch_up(lines).select("messages")) == [(1,), (1,)]
    assert (healthy_topic.publish.call_count, failing_topic.publish.call_count) == (
        1,
        2,
    )


def test_receipts_reconcile_with_topics_and_quarantine_on_edge_cases(spark, delivery):
    line_texts = ["h,t,p", "u,t,p", ",t,é", "cut,off", "", "v,t,,", None]
    clicks = [("a", line_no, text) for line_no, text in enumerate(line_texts, 1)]
    clicks += [
        ("a", 2, "u,t,p"),
        ("a", None, "w,t,p"),
        ("b", None, "u,t,p"),
        (None, 2, "u,t,p"),
    ]
    orders = [("a", 1, "u,d,5,1,c,0"), ("b", 2, "u,t,p"), ("c", 9, "u,d,5,1,c,0,more")]
    delivery.apply(create_labelled_lines(spark, clicks, orders), Batch("test", 0))
    delivery.apply(
        create_labelled_lines(spark, [("a", 8, "u,t,p"), ("a", 9, "x")], []),
        Batch("test", 1),
    )
    assert collect_sorted_rows(delivery.result()) == [
        ("t_click", None, 1, 1, 3, 2, 0),
        ("t_click", "a", 5, 2, 13, 8, 4),
        ("t_click", "b", 0, 0, 0, None, 0),
        ("t_order", "a", 0, 0, 0, None, 0),
        ("t_order", "b", 0, 0, 0, None, 1),
        ("t_order", "c", 1, 1, 5, 9, 0),
    ]
    assert [topic.read().count() for topic in delivery.topics.values()] == [6, 1]
    assert delivery.rejected.read().count() == 5


def test_batch_is_fully_cached_before_quarantine_scan(spark, delivery):
    def get_fully_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    cached_before = get_fully_cached_rdd_ids()
    cached_at_append = set()
    with mock.patch.object(
        delivery.rejected,
        "append",
        lambda *_: cached_at_append.update(get_fully_cached_rdd_ids()),
    ):
        delivery.apply(
            create_labelled_lines(spark, [("a", 2, "u,t,p")], [("a", 2, "cut,off")]),
            Batch("test"),
        )
    assert len(cached_at_append - cached_before) == 1


def test_receipt_query_scans_lines_once(spark, delivery):
    scan_counts = []

    def count_scans(receipts_df, _):
        scan_counts.append(
            receipts_df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )

    with mock.patch.object(delivery.receipts, "append", count_scans):
        delivery.apply(
            create_labelled_lines(spark, [("a", 2, "u,t,p")], [("a", 2, "cut,off")]),
            Batch("test"),
        )
    assert scan_counts == [1, 1]


def test_messages_with_same_file_and_key_share_partition_in_line_order(
    spark, like_a_cluster
):
    rows = [
        (name, line_no, f"{line_no % 3},{name},{line_no}")
        for name in "ab"
        for line_no in range(90, 1, -1)
    ]
    records = to_kafka_records(
        click_messages(create_df(spark, LINES_SCHEMA, rows).repartition(5))
    )
    line_nos_by_group = defaultdict(list)
    for key, value, partition_id in records.select("*", spark_partition_id()).collect():
        name, line_no = value.split(",")
        line_nos_by_group[name, key, partition_id].append(int(line_no))
    assert len(line_nos_by_group) == 6
    assert all(line_nos == sorted(line_nos) for line_nos in line_nos_by_group.values())
