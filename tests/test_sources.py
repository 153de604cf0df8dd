"""Tests for text file, topic and replay sources."""

import gzip
import json
from datetime import datetime
from unittest import mock

import pytest

from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import MESSAGES_SCHEMA, read_table
from tallyhouse.sources.text_files import (
    list_files,
    number_lines,
    read_lines,
    stream_lines,
)
from tallyhouse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    kafka_start_options,
)
from tests.checking import collect_sorted_rows
from tests.shops import (
    split_stream_tables,
    create_df,
    messages,
    write_csv_files,
    write_tables,
)

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def collect_batches(
    stream, checkpoint_dir, transform=lambda df: df
) -> list[list[tuple]]:
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda df, _: batches.append(collect_sorted_rows(transform(df)))
    )
    query = (
        writer.option("checkpointLocation", str(checkpoint_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return batches


class TestTextFiles:
    @pytest.fixture
    def files(self, tmp_path, settings, like_a_cluster):
        """Return an input directory and its numbered lines. The largest file spans many splits."""
        settings("spark.sql.files.maxPartitionBytes", 700)
        settings("spark.sql.files.openCostInBytes", 1)
        long_file = ["" if i % 9 == 0 else f"line {i},首" for i in range(400)]
        contents = {"long": long_file, "a b+c%20": ["x" * 3000, "", "z"], "empty": []}
        folder = write_csv_files(tmp_path / "files", **contents)
        (tmp_path / "files/windows.csv").write_bytes(b"one\r\ntwo")
        (tmp_path / "files/packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
        lines_by_file = {f"{name}.csv": lines for name, lines in contents.items()}
        lines_by_file |= dict.fromkeys(["windows.csv", "packed.csv.gz"], ["one", "two"])
        numbered_lines = [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        ]
        return folder, sorted(numbered_lines)

    def test_lines_are_numbered_across_splits(self, spark, files):
        folder, expected = files
        assert (
            collect_sorted_rows(
                read_lines(spark, folder, root=folder).select(*LINE_COLUMNS)
            )
            == expected
        )

    def test_list_files_and_read_lines_use_same_file_names(
        self, spark, files, tmp_path
    ):
        folder, expected = files
        expected_names = {f"file:{folder}/{name}" for name, _, _ in expected}
        assert {
            line.file_name for line in read_lines(spark, folder).collect()
        } == expected_names
        listed_names = {name for (name,) in list_files(spark, folder).collect()}
        assert listed_names == expected_names | {f"file:{folder}/empty.csv"}
        with pytest.raises(ValueError, match="does not lie under"):
            list_files(spark, folder, root=f"{tmp_path}/file")

    def test_streamed_lines_are_numbered_across_splits(self, spark, files, tmp_path):
        folder, expected = files
        stream = stream_lines(spark, folder, files_per_batch=2, root=folder)
        batches = collect_batches(
            stream,
            tmp_path / "checkpoint",
            lambda df: number_lines(df).select(*LINE_COLUMNS),
        )
        assert sorted(line for batch in batches for line in batch) == expected


class TestReplay:
    SENT = messages(*[("u", "t,p", second) for second in range(9)])

    def test_replays_single_file_as_one_batch(self, spark, tmp_path):
        tables = write_tables(
            tmp_path / "tables", click_topic=self.SENT, order_topic=self.SENT
        )
        batches = collect_batches(
            replay_table(spark, tables, "click_topic"), tmp_path / "checkpoint"
        )
        assert batches == [self.SENT]

    def test_replays_files_as_batches_in_arrival_order(self, spark, tmp_path):
        source_tables = write_tables(tmp_path / "whole", click_topic=self.SENT)
        tables = split_stream_tables(source_tables, tmp_path / "cut")
        batches = collect_batches(
            replay_table(spark, tables, "click_topic"), tmp_path / "checkpoint"
        )
        assert (len(batches), sum(batches, [])) == (3, self.SENT)

    def test_replays_all_rows_of_multi_file_table(self, spark, tmp_path):
        create_df(spark, MESSAGES_SCHEMA, self.SENT).repartition(6).write.parquet(
            f"{tmp_path}/click_topic.parquet"
        )
        batches = collect_batches(
            replay_table(spark, tmp_path, "click_topic"), tmp_path / "checkpoint"
        )
        assert len(batches) > 1
        assert sorted(sum(batches, [])) == collect_sorted_rows(
            read_table(spark, tmp_path, "click_topic")
        )


class TestTopics:
    def test_folder_topic_streams_each_published_batch_once(self, spark, tmp_path):
        topic = FolderTopic(spark, f"{tmp_path}/topic")
        stream = topic.stream().select("msg_key", "msg_value")
        for _ in range(2):
            topic.publish(
                create_df(spark, MESSAGES_SCHEMA, messages(("u", "v", 0))), Batch("w")
            )
        assert collect_batches(stream, tmp_path / "checkpoint") == [[("u", "v")]]

    def test_decodes_kafka_records_as_strings_with_utc_arrival_time(self, spark):
        records = spark.sql(
            "SELECT CAST(NULL AS BINARY) AS key, encode('t,首', 'UTF-8') AS value, 3 AS partition, "
            "9L AS offset, TIMESTAMP '2024-11-03 06:30:00.000001Z' AS timestamp"
        )
        arrival_time = datetime(2024, 11, 3, 6, 30, 0, 1)
        assert collect_sorted_rows(from_kafka_records(records)) == [
            (None, "t,首", 3, 9, arrival_time)
        ]

    def test_kafka_read_requests_only_new_offsets(self, spark):
        # The broker address is a placeholder; no connection is opened.
        topic = KafkaTopic(spark, "broker:9092", "t_click")
        last_offsets = create_df(
            spark, "segment string, last_offset bigint", [("1", 41)]
        )
        mock_read = mock.Mock(return_value=create_df(spark, MESSAGES_SCHEMA, []))
        with mock.patch.multiple(topic, read=mock_read, _partitions=lambda: [0, 1]):
            assert "segment" in topic.read_after(last_offsets).columns
        assert json.loads(*mock_read.call_args.args) == {"t_click": {"0": -2, "1": 42}}

    def test_kafka_start_options_accept_named_offset_or_utc_timestamp(self):
        assert kafka_start_options("earliest") == {"startingOffsets": "earliest"}
        for start in ("1970-01-01 00:00:02", "1970-01-01T01:00:02+01:00"):
            assert kafka_start_options(start)["startingTimestamp"] == "2000"
