"""CLI commands for streaming jobs.

Each job stops after its current micro-batch on SIGTERM, or when a ``STOP`` file is written to its
directory while it runs. Restarting with the same directory resumes from the checkpoint.
"""

from __future__ import annotations

import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import options
from tallyhouse.locations import Location
from tallyhouse.sinks.folders import require_path_absent, write_new
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.results import ResultTable
from tallyhouse.sources.messages import labelled
from tallyhouse.sources.replay import stream_folder
from tallyhouse.sources.tables import RESULTS_SCHEMA, USER_UPDATES_SCHEMA, USERS_SCHEMA
from tallyhouse.sources.text_files import stream_lines
from tallyhouse.sources.topics import EARLIEST, LATEST
from tallyhouse.streaming.buyers.age_lookups import AgeLookupAudit
from tallyhouse.streaming.buyers.alerts import LimitAlerts
from tallyhouse.streaming.buyers.browsing import ClicksBeforeOrder
from tallyhouse.streaming.buyers.enrichment import OrderEnrichment
from tallyhouse.streaming.buyers.sessions import ClickSessions
from tallyhouse.streaming.job import BATCH_INTERVAL, StreamJob, run_until
from tallyhouse.streaming.landing.clicks import ClickIngest
from tallyhouse.streaming.landing.delivery import FileDelivery
from tallyhouse.streaming.landing.topics import DeadLetterQueue, TopicArchive
from tallyhouse.streaming.landing.users import UserUpsert
from tallyhouse.streaming.pages.from_position import ClicksFromOffset
from tallyhouse.streaming.pages.timelines import (
    ClickHistory,
    HourlyClicks,
    TrendingPages,
)
from tallyhouse.streaming.pages.visitors import PageVisitors
from tallyhouse.streaming.totals.changing_ages import SpendByChangingAge
from tallyhouse.streaming.totals.from_files import FilesToTotals
from tallyhouse.streaming.totals.resends import DeduplicatedSpend
from tallyhouse.streaming.totals.result_table import RunningTotals

# Jobs available to ``follow``, grouped by input source.
CLICK_JOBS = {
    "click-history": ClickHistory,
    "hourly-clicks": HourlyClicks,
    "trending-pages": TrendingPages,
    "page-visitors": PageVisitors,
    "sessions": ClickSessions,
}
ORDER_AND_USER_JOBS = {
    "enrichment": OrderEnrichment,
    "without-resends": DeduplicatedSpend,
    "limit-alerts": LimitAlerts,
    "age-lookups": AgeLookupAudit,
}
MULTI_TOPIC_JOBS = {
    "archive": TopicArchive,
    "dead-letters": DeadLetterQueue,
    "clicks-before-order": ClicksBeforeOrder,
}


def totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals of clicks per page and spend per buyer age in the result table."""
    store = options.build_result_store(spark, args)
    if args.opening_totals:
        if not isinstance(store, ResultTable):
            raise SystemExit("--opening-totals goes with --results")
        initial_totals = spark.read.schema(RESULTS_SCHEMA).parquet(args.opening_totals)
        store.open(initial_totals, Quarantine(spark, f"{args.folder}/quarantine"))
    click_topic, order_topic = options.topics(spark, args, args.start)
    messages = labelled(
        clicks=None if args.only == "orders" else click_topic.stream(),
        orders=None if args.only == "clicks" else order_topic.stream(),
    )
    user_reader = (
        None if args.only == "clicks" else options.build_user_reader(spark, args)
    )
    _run_stream_job(
        RunningTotals(spark, args.folder, store, user_reader), messages, args
    )


def files_to_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish click and order files as they arrive, and keep the result table up to date."""
    store = options.build_result_store(spark, args)
    user_reader = options.build_user_reader(spark, args)
    topics = (
        options.topics(spark, args, EARLIEST)
        if args.brokers or args.topic_folder
        else None
    )
    pipeline = FilesToTotals(spark, args.folder, store, user_reader, topics)
    lines = labelled(stream_lines(spark, args.clicks), stream_lines(spark, args.orders))
    with _job_lifecycle(pipeline.consumer, args) as should_stop:
        if args.once:
            pipeline.catch_up(lines)
        else:
            run_until(pipeline.start(lines, args.interval), should_stop)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Publish click and order files as they arrive, recording a delivery receipt per file."""
    lines = [
        stream_lines(spark, folder, root=args.root)
        for folder in (args.clicks, args.orders)
    ]
    _run_stream_job(
        FileDelivery(spark, args.folder, *options.topics(spark, args)),
        labelled(*lines),
        args,
    )


def ingest_clicks(spark: SparkSession, args: Namespace) -> None:
    """Append incoming click text files to a typed table partitioned by day."""
    _run_stream_job(
        ClickIngest(spark, args.folder),
        stream_lines(spark, args.files, root=args.root),
        args,
    )


def user_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming Parquet update files into a user table."""
    job = UserUpsert(spark, args.folder)
    if args.users:
        job.open(spark.read.schema(USERS_SCHEMA).parquet(args.users))
    _run_stream_job(job, stream_folder(spark, args.updates, USER_UPDATES_SCHEMA), args)


def count_clicks(spark: SparkSession, args: Namespace) -> None:
    """Count clicks per page from the starting offset, recording the offset reached."""
    click_topic, _ = options.topics(spark, args, args.start)
    job = ClicksFromOffset(spark, args.folder)
    job.open(click_topic.read(), args.start)
    _run_stream_job(job, click_topic.stream(), args)


def changing_ages(spark: SparkSession, args: Namespace) -> None:
    """Aggregate spend by buyer age as of each order's arrival."""
    _, order_topic = options.topics(spark, args, args.start)
    job = SpendByChangingAge(
        spark,
        args.folder,
        users=options.build_user_reader(spark, args),
        updates=lambda: spark.read.schema(USER_UPDATES_SCHEMA).parquet(args.updates),
    )
    _run_stream_job(job, order_topic.stream(), args)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on the live topics."""
    clicks, orders = options.topics(spark, args, args.start)
    if args.job in CLICK_JOBS:
        _run_stream_job(CLICK_JOBS[args.job](spark, args.folder), clicks.stream(), args)
    elif args.job in ORDER_AND_USER_JOBS:
        job = ORDER_AND_USER_JOBS[args.job](
            spark, args.folder, options.build_user_reader(spark, args)
        )
        _run_stream_job(job, orders.stream(), args)
    else:
        messages = labelled(clicks.stream(), orders.stream())
        _run_stream_job(MULTI_TOPIC_JOBS[args.job](spark, args.folder), messages, args)


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = _add_consumer_command(subparsers, "totals", totals)
    options.add_store_options(parser)
    parser.add_argument(
        "--opening-totals", help="Parquet totals with which a new table starts"
    )
    parser.add_argument(
        "--only", choices=["clicks", "orders"], help="run one stream alone"
    )

    parser = _add_stream_command(subparsers, "files-to-totals", files_to_totals)
    options.add_path_options(parser, "clicks", "orders")
    options.add_topic_options(parser, required=False)
    options.add_store_options(parser)

    parser = _add_stream_command(subparsers, "deliver", deliver)
    options.add_path_options(parser, "clicks", "orders")
    options.add_topic_options(parser)
    options.add_root_option(parser)

    parser = _add_stream_command(subparsers, "ingest-clicks", ingest_clicks)
    options.add_path_options(parser, "files")
    options.add_root_option(parser)

    parser = _add_stream_command(subparsers, "user-upsert", user_upsert)
    options.add_path_options(parser, "updates")
    parser.add_argument("--users", help="Parquet users with which a new table starts")

    _add_consumer_command(subparsers, "count-clicks", count_clicks)

    parser = _add_consumer_command(subparsers, "changing-ages", changing_ages)
    options.add_path_options(parser, "updates")
    options.add_user_options(parser)

    parser = _add_consumer_command(subparsers, "follow", follow)
    parser.add_argument(
        "job", choices=[*CLICK_JOBS, *ORDER_AND_USER_JOBS, *MULTI_TOPIC_JOBS]
    )
    options.add_user_options(parser)


def _add_stream_command(subparsers, name: str, handler: options.Command):
    parser = options.add_command(subparsers, name, handler)
    parser.add_argument(
        "--folder", required=True, help="for the job's checkpoint and tables"
    )
    parser.add_argument(
        "--interval", default=BATCH_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="at the end, copy the result here"
    )
    return parser


def _add_consumer_command(subparsers, name: str, handler: options.Command):
    parser = _add_stream_command(subparsers, name, handler)
    options.add_topic_options(parser)
    parser.add_argument(
        "--start",
        default=LATEST,
        help="where a first start begins on a broker: earliest, latest (default) or an ISO time",
    )
    return parser


def _run_stream_job(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    with _job_lifecycle(job, args) as should_stop:
        run_until(
            [job.start(stream_df, None if args.once else args.interval)], should_stop
        )


@contextmanager
def _job_lifecycle(job: StreamJob, args: Namespace) -> Iterator[Callable[[], bool]]:
    """Yield a stop predicate, then write the job's result to ``--output`` if it is set."""
    if args.output:
        require_path_absent(job.spark, args.output)
    with _watch_stop_request(job.spark, args.folder) as should_stop:
        yield should_stop
    if args.output:
        options.report(rows=write_new(job.result(), args.output).count())


@contextmanager
def _watch_stop_request(
    spark: SparkSession, folder: str
) -> Iterator[Callable[[], bool]]:
    """Yield a stop predicate. A stale ``STOP`` file from a previous run is ignored."""
    stop_file = Location(spark, f"{folder}/STOP")
    sigterm_received = threading.Event()

    def get_stop_file_mtime() -> int | None:
        return stop_file.modified_ms() if stop_file.exists() else None

    start_mtime = get_stop_file_mtime()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: sigterm_received.set())
    try:
        yield lambda: sigterm_received.is_set() or get_stop_file_mtime() not in (
            None,
            start_mtime,
        )
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
