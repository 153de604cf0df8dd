"""Test streaming jobs with crashes, restarts, late data and user updates. Bad input is synthetic."""

import os
import threading
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import table_jobs
from tallyhouse.locations import Location
from tallyhouse.operators import sizing
from tallyhouse.sinks.folders import Batch
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import labelled
from tallyhouse.sources.replay import stream_folder
from tallyhouse.sources.tables import MESSAGES_SCHEMA, USER_UPDATES_SCHEMA, USERS_SCHEMA
from tallyhouse.sources.text_files import stream_lines
from tallyhouse.streaming.buyers.alerts import LimitAlerts
from tallyhouse.streaming.buyers.browsing import ClicksBeforeOrder
from tallyhouse.streaming.buyers.sessions import ClickSessions
from tallyhouse.streaming.job import StreamJob, run_until
from tallyhouse.streaming.landing.clicks import ClickIngest
from tallyhouse.streaming.landing.topics import DeadLetterQueue, TopicArchive
from tallyhouse.streaming.landing.users import UserUpsert
from tallyhouse.streaming.pages.from_position import ClicksFromOffset
from tallyhouse.streaming.pages.timelines import ClickHistory, HourlyClicks
from tallyhouse.streaming.pages.visitors import stream_approx_page_visitors
from tallyhouse.streaming.totals.resends import DeduplicatedSpend
from tests.checking import (
    assert_same_rows,
    compute_expected_result,
    collect_sorted_rows,
)
from tests.running import (
    count_largest_task_rows,
    count_scanned_rows,
    run_checks_concurrently,
)
from tests.shops import at, click, create_df, messages, order, write_csv_files

HOUR, DAY = 3600, 86400
FILE_SINK_JOBS = {"stream_dead_letters", "stream_topic_archive"}
STREAMING_JOBS = {
    name: job for name, job in table_jobs().items() if name.startswith("stream_")
}


class TopicProducer:
    """A Parquet-backed topic that tests append messages to between job runs."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.sent = 0

    def send(self, *records):
        df = create_df(
            self.spark, MESSAGES_SCHEMA, messages(*records, first_offset=self.sent)
        )
        df.coalesce(1).write.mode("append").parquet(self.folder)
        self.sent += len(records)
        return self.stream()

    def read(self):
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.folder)

    def stream(self):
        return stream_folder(self.spark, self.folder, MESSAGES_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def one_user(spark, age=30, limit="10"):
    return create_df(spark, USERS_SCHEMA, [("u", age, "F", "2024-01-01", limit)])


@pytest.fixture(scope="module")
def despite_crashes(request, spark, odd_tables):
    """Check each job while crashing and restarting it after every table commit in a micro-batch."""
    original_move = Location.move_unless_taken
    original_catch_up = StreamJob.catch_up
    baseline_estimate = stream_approx_page_visitors(spark, odd_tables).toArrow()
    thread_state = threading.local()

    def commit_and_crash(source, target):
        moved = original_move(source, target)
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            raise OSError("power cut")
        return moved

    def catch_up_with_retries(self, stream):
        for _ in range(20):
            try:
                return original_catch_up(self, stream)
            except StreamingQueryException as error:
                assert "power cut" in str(error)
                thread_state.crashes += 1
        raise AssertionError("the job makes no progress")

    def check_recovery(name):
        job, thread_state.crashes = STREAMING_JOBS[name], 0
        is_estimate = job is stream_approx_page_visitors
        expected = (
            baseline_estimate
            if is_estimate
            else compute_expected_result(job, odd_tables)
        )
        assert_same_rows(job(spark, odd_tables), expected)
        assert thread_state.crashes >= 3

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_unless_taken", commit_and_crash)
        patch.setattr(StreamJob, "catch_up", catch_up_with_retries)
        return run_checks_concurrently(request, check_recovery)


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS.keys() - FILE_SINK_JOBS))
def test_result_is_unchanged_by_crash_after_each_commit(despite_crashes, name):
    despite_crashes[name].result()


@pytest.mark.parametrize("job_type", [DeadLetterQueue, TopicArchive])
def test_file_sinks_write_replayed_batch_exactly_once(
    spark, tmp_path, folder, topic, job_type
):
    job_type(spark, folder).catch_up(labelled(clicks=topic.send(("u", None, 0))))
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    result = job_type(spark, folder).catch_up(
        labelled(clicks=topic.send(("u", "cut off", DAY)))
    )
    assert result.count() == spark.read.parquet(f"{folder}/messages").count() == 2


def test_archive_stores_raw_messages_partitioned_by_topic_and_date(
    spark, tmp_path, folder, topic
):
    archive = TopicArchive(spark, folder)
    archive.catch_up(labelled(orders=topic.send((None, "", 0.000001), ("", None, DAY))))
    assert collect_sorted_rows(
        archive.messages().drop("topic", "arrival_date")
    ) == collect_sorted_rows(topic.read())
    assert (tmp_path / "job/messages/topic=t_order/arrival_date=2024-06-02").is_dir()


class TestStopping:
    def test_graceful_stop_finishes_running_batch(self, spark, folder, topic):
        class BatchRecordingJob(HourlyClicks):
            def apply(self, df, batch):
                started_batches.append(batch.number)
                super().apply(df, batch)

        started_batches = []
        job = BatchRecordingJob(spark, folder)
        query = job.start(topic.send(click("u", "a", 0)), interval="1 second")
        run_until([query], should_stop=lambda: bool(started_batches))
        assert not query.isActive
        assert collect_sorted_rows(job.catch_up(topic.send(click("u", "a", 1)))) == [
            ("a", at(0), 2, 0)
        ]
        assert started_batches == [0, 1]

    def test_query_failure_stops_other_queries_and_propagates(
        self, spark, tmp_path, topic
    ):
        class FailingJob(HourlyClicks):
            def apply(self, df, batch):
                raise OSError("disk full")

        stream = topic.send(click("u", "a", 0))
        healthy_query = HourlyClicks(spark, f"{tmp_path}/a").start(stream)
        with pytest.raises(StreamingQueryException, match="disk full"):
            run_until(
                [healthy_query, FailingJob(spark, f"{tmp_path}/b").start(stream)],
                lambda: False,
            )
        assert not healthy_query.isActive


class TestLandingFiles:

    def test_ingests_file_with_old_modification_time(self, spark, tmp_path, folder):
        input_dir = write_csv_files(tmp_path / "files", a=["header", f"u,{at(0)},p"])
        job = ClickIngest(spark, folder)
        job.catch_up(stream_lines(spark, input_dir, root=input_dir))
        write_csv_files(tmp_path / "files", b=["header", "u,never,p"])
        os.utime(f"{input_dir}/b.csv", (1, 1))
        ClickIngest(spark, folder).catch_up(
            stream_lines(spark, input_dir, root=input_dir)
        )
        clicks_df = job.clicks.read().select("file_name", "line_no", "click_date")
        assert collect_sorted_rows(clicks_df) == [
            ("a.csv", 2, at(0).date()),
            ("b.csv", 2, None),
        ]

    def test_batch_writes_one_file_per_day_and_reads_prune_partitions(
        self, spark, tmp_path, folder
    ):
        lines = ["header", f"u,{at(0)},p", f"u,{at(DAY)},p"]
        job = ClickIngest(spark, folder)
        job.catch_up(
            stream_lines(
                spark,
                write_csv_files(tmp_path / "files", **dict.fromkeys("abcd", lines)),
            )
        )
        first_day_df = job.clicks.read([str(at(0).date())])
        assert (
            len(job.result().inputFiles()),
            len(first_day_df.inputFiles()),
            first_day_df.count(),
        ) == (2, 1, 4)


def visits(spark, make, users: int, second: int):
    """Build one message for each of ``users`` users: a click on a distinct page, or an order."""
    records = [make(str(uid), uid + 11, second) for uid in range(users)]
    return create_df(
        spark, MESSAGES_SCHEMA, messages(*records, first_offset=second * 10**6)
    )


def all_users(spark):
    return create_df(
        spark,
        USERS_SCHEMA,
        [(str(uid), 30, "F", "2024-01-01", "10") for uid in range(5000)],
    )


def updates(spark, users: int, second: int):
    rows = [
        (second, str(uid), at(second), False, second, *"Fdl") for uid in range(users)
    ]
    return create_df(spark, USER_UPDATES_SCHEMA, rows)


def get_stateful_jobs(spark) -> dict[str, tuple]:
    """Map each job name to its constructor and a batch factory taking ``(users, second)``."""
    make_clicks = partial(visits, spark, click)
    make_orders = partial(visits, spark, order)
    user_kwargs = {"users": partial(all_users, spark)}
    return {
        "users": (UserUpsert, partial(updates, spark)),
        "sessions": (ClickSessions, make_clicks),
        "history": (ClickHistory, make_clicks),
        "resends": (partial(DeduplicatedSpend, **user_kwargs), make_orders),
        "alerts": (partial(LimitAlerts, **user_kwargs), make_orders),
        "browsing": (
            ClicksBeforeOrder,
            lambda *args: labelled(make_clicks(*args), make_orders(*args)),
        ),
    }


@pytest.fixture(scope="module")
def rows_written_by_a_small_batch(request, spark, tmp_path_factory):
    """Count rows each job writes for a late batch, given same-minute state for 500 or 5,000 users."""
    jobs = get_stateful_jobs(spark)

    def count_written_rows(name, num_stored_users):
        (job_type, make_batch), folder, row_counts = (
            jobs[name],
            tmp_path_factory.mktemp(name),
            [],
        )
        job = job_type(spark, str(folder))
        for batch_id, df in enumerate(
            [make_batch(num_stored_users, 30), make_batch(100, 10)]
        ):
            job.apply(job.prepare(df), Batch("w", batch_id))
            row_counts.append(
                sum(
                    pq.read_metadata(file).num_rows
                    for file in folder.rglob("*.parquet")
                )
            )
        return row_counts[1] - row_counts[0]

    return run_checks_concurrently(
        request,
        lambda name: (count_written_rows(name, 500), count_written_rows(name, 5000)),
    )


@pytest.mark.parametrize(
    "name", ["users", "sessions", "history", "resends", "alerts", "browsing"]
)
def test_late_batch_write_volume_is_independent_of_state_size(
    rows_written_by_a_small_batch, name
):
    small_state_writes, large_state_writes = rows_written_by_a_small_batch[
        name
    ].result()
    assert 100 <= small_state_writes == large_state_writes <= 500


@pytest.fixture(scope="module")
def history_read_by_a_timely_batch(request, spark, tmp_path_factory):
    """Count rows per history scan in each job for a 100-user batch two hours after a 3,000-user one."""
    original_read_since = SnapshotTable.read_since
    thread_state = threading.local()

    def read_since_spy(table, *period):
        thread_state.scans.append(
            count_scanned_rows(original_read_since(table, *period))
        )
        return original_read_since(table, *period)

    def measure_scans(name):
        job_type, make_batch = get_stateful_jobs(spark)[name]
        job = job_type(spark, str(tmp_path_factory.mktemp(name)))
        for batch_id, df in enumerate(
            [make_batch(3000, 30), make_batch(100, 2 * HOUR)]
        ):
            thread_state.scans = []
            job.apply(job.prepare(df), Batch("w", batch_id))
        return thread_state.scans

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SnapshotTable, "read_since", read_since_spy)
        return run_checks_concurrently(request, measure_scans)


@pytest.mark.parametrize(
    "name", ["sessions", "history", "resends", "alerts", "browsing"]
)
def test_on_time_batch_does_not_scan_earlier_hours_of_same_day(
    history_read_by_a_timely_batch, name
):
    assert max(history_read_by_a_timely_batch[name].result()) <= 100


def test_page_history_is_distributed_across_tasks(spark, folder, monkeypatch):
    def replace_spy(old_df, new_df, batch, **kwargs):
        max_task_rows.append(count_largest_task_rows(new_df))
        original_replace(old_df, new_df, batch, **kwargs)

    job = ClickHistory(spark, folder)
    max_task_rows = []
    original_replace = job.log.replace
    monkeypatch.setattr(job.log, "replace", replace_spy)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    seconds = range(0, 20 * DAY, 2 * HOUR)
    for batch_id, times in enumerate([seconds, seconds[100:]]):
        df = create_df(
            spark,
            MESSAGES_SCHEMA,
            messages(*[click("u", "a", second) for second in times]),
        )
        job.apply(job.prepare(df), Batch("w", batch_id))
    assert collect_sorted_rows(job.result()) == [
        ("a", at(second), 1 + (n >= 100), n + 1 + max(n - 99, 0))
        for n, second in enumerate(seconds)
    ]
    assert (
        max(*max_task_rows, count_largest_task_rows(job.result())) <= len(seconds) / 3
    )


class TestStartPosition:
    @pytest.mark.parametrize(
        ("start", "clicks"),
        [("earliest", 4), ("latest", 1), (str(at(5)), 3), (str(at(DAY)), 1)],
    )
    def test_starting_offset_is_resolved_only_once(
        self, spark, folder, topic, start, clicks
    ):
        topic.send(click("u", "a", 0), click("u", "a", 5), click("u", "a", 1))
        ClicksFromOffset(spark, folder).open(topic.read(), start)
        stream = topic.send(click("u", "a", DAY))
        job = ClicksFromOffset(spark, folder)
        job.open(topic.read())
        assert collect_sorted_rows(job.catch_up(stream)) == [("a", clicks)]
        assert job.positions.read().first().next_offset == 4

    def test_new_checkpoint_resumes_from_stored_offsets(self, spark, folder, topic):
        job = ClicksFromOffset(spark, folder)
        job.catch_up(topic.send(click("u", "a", 0)))
        topic.send(click("u", "b", 1))
        job.apply(
            job.prepare(topic.read()), Batch("a query that starts from the beginning")
        )
        assert collect_sorted_rows(job.result()) == [("a", 1), ("b", 1)]


class TestLateData:
    def test_late_click_merges_sessions_across_midnight(self, spark, folder, topic):
        make_job = partial(ClickSessions, spark, folder)
        stream = topic.send(click("u", "a", DAY - 1800), click("u", "c", DAY + 1800))
        assert make_job().catch_up(stream).count() == 2
        merged_df = make_job().catch_up(topic.send(click("u", "b", DAY)))
        assert collect_sorted_rows(merged_df) == [
            ("u", at(DAY - 1800), at(DAY + 1800), 3, "a", "c")
        ]

    @pytest.mark.parametrize("hours", [4, 5, 100])
    def test_session_is_extended_regardless_of_duration(
        self, spark, folder, topic, hours
    ):
        start, end = DAY - 1, DAY - 1 + hours * HOUR
        job = ClickSessions(spark, folder)
        job.catch_up(
            topic.send(*[click("robot", "a", s) for s in range(start, end + 1, 1800)])
        )
        sessions_df = job.catch_up(topic.send(click("robot", "z", end + 1800)))
        assert collect_sorted_rows(sessions_df) == [
            ("robot", at(start), at(end + 1800), 2 * hours + 2, "a", "z")
        ]

    def test_late_batch_updates_later_days_without_rewriting_earlier_days(
        self, spark, folder, topic
    ):
        job = ClickHistory(spark, folder)
        job.catch_up(topic.send(click("u", "a", 0), click("u", "a", 2 * DAY)))
        first_day_files = set(job.log.read(["2024-06-01"]).inputFiles())
        history_df = job.catch_up(topic.send(click("u", "a", DAY)))
        assert [row[-1] for row in collect_sorted_rows(history_df)] == [1, 2, 3]
        assert first_day_files < set(history_df.inputFiles())

    def test_late_message_reclassifies_order_as_duplicate(self, spark, folder, topic):
        make_job = partial(DeduplicatedSpend, spark, folder, partial(one_user, spark))
        stream = topic.send(order("u", 5, DAY - 60), order("u", 5, DAY + 60))
        assert collect_sorted_rows(make_job().catch_up(stream)) == [(30, 2, 10, 0, 0)]
        assert collect_sorted_rows(
            make_job().catch_up(topic.send(order("u", 5, DAY)))
        ) == [(30, 1, 5, 2, 10)]

    def test_alert_is_kept_after_refund_and_recomputed_for_late_order(
        self, spark, folder, topic
    ):
        def send_and_collect_alerts(*records):
            job = LimitAlerts(spark, folder, partial(one_user, spark))
            return [
                row[2:]
                for row in collect_sorted_rows(job.catch_up(topic.send(*records)))
            ]

        assert send_and_collect_alerts(order("u", 10, DAY)) == []
        assert send_and_collect_alerts(order("u", "0.01", 2 * DAY)) == [
            (at(2 * DAY), 2, Decimal("10.01"))
        ]
        assert send_and_collect_alerts(order("u", -9, 3 * DAY)) == [
            (at(2 * DAY), 2, Decimal("10.01"))
        ]
        assert send_and_collect_alerts(order("u", 1, 0)) == [(at(DAY), 2, 11)]

    @pytest.mark.parametrize("first", ["clicks", "orders"])
    def test_join_is_independent_of_stream_arrival_order(
        self, spark, tmp_path, folder, first
    ):
        topics = {
            name: TopicProducer(spark, tmp_path / name) for name in ("clicks", "orders")
        }
        records_by_topic = {
            "clicks": [
                click("u", "a", DAY + seconds) for seconds in (-1701, -1700, 100, 101)
            ],
            "orders": [order("u", 1, DAY + 100)],
        }
        for name in sorted(topics, key=lambda name: name != first):
            topics[name].send(*records_by_topic[name])
            streams = {name: topic.stream() for name, topic in topics.items()}
            matched_df = ClicksBeforeOrder(spark, folder).catch_up(labelled(**streams))
        assert collect_sorted_rows(matched_df.select("clicks", "last_click")) == [
            (2, at(DAY + 100))
        ]

    def test_stale_update_does_not_restore_deleted_user(self, spark, folder):
        job = UserUpsert(spark, folder)
        job.open(one_user(spark))
        deletion = (1, "u", at(9), True, *[None] * 4)
        stale_update = (2, "u", at(5), False, 31, *"Fdl")
        for batch_id, update in enumerate([deletion, stale_update]):
            job.apply(
                create_df(spark, USER_UPDATES_SCHEMA, [update]), Batch("w", batch_id)
            )
            assert job.result().isEmpty()
