"""Shared CLI options and factories for the objects they configure."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sinks.results import DatabaseResultTable, ResultStore, ResultTable
from tallyhouse.sources.database import Database, DatabaseUsers
from tallyhouse.sources.messages import CLICK_TOPIC, ORDER_TOPIC
from tallyhouse.sources.tables import USERS_SCHEMA
from tallyhouse.sources.topics import LATEST, FolderTopic, KafkaTopic, Topic
from tallyhouse.streaming.job import TableReader
from tallyhouse.streaming.landing.users import UserUpsert

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Add a subcommand that calls ``handler`` and uses its docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def report(**metrics: object) -> None:
    """Print a command's metrics as one line of JSON for the calling scheduler."""
    print(json.dumps(metrics))


def add_path_options(parser: ArgumentParser, *names: str) -> None:
    """Add a required directory option for each name."""
    for name in names:
        parser.add_argument(f"--{name}", required=True, metavar="FOLDER")


def add_root_option(parser: ArgumentParser) -> None:
    """Add ``--root`` for commands that record each row's source file."""
    parser.add_argument(
        "--root", metavar="FOLDER", help="name files by their path under this"
    )


def add_row_limit_option(parser: ArgumentParser) -> None:
    """Add ``--rows`` to limit the number of rows printed."""
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable ``NAME=VALUE`` option."""

    # argparse includes this function's name in its error message for invalid values.
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_topic_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add the options used by ``topics``."""
    backend_group = parser.add_mutually_exclusive_group(required=required)
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="folder with one subfolder per topic"
    )
    parser.add_argument("--click-topic", default=CLICK_TOPIC)
    parser.add_argument("--order-topic", default=ORDER_TOPIC)
    add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def topics(spark: SparkSession, args: Namespace, start: str = LATEST) -> list[Topic]:
    """Return the click and order topics, backed by Kafka or by directories."""
    topic_names = (args.click_topic, args.order_topic)
    if args.brokers:
        kafka_options = dict(args.kafka_option)
        return [
            KafkaTopic(spark, args.brokers, name, start, kafka_options)
            for name in topic_names
        ]
    return [FolderTopic(spark, f"{args.topic_folder}/{name}") for name in topic_names]


def add_user_options(parser: ArgumentParser) -> None:
    """Add the options used by ``build_user_reader``."""
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--users", help="Parquet user table")
    source_group.add_argument(
        "--live-users", help="folder of a running user-upsert job"
    )
    parser.add_argument(
        "--database",
        help='JSON file {"url": ..., "properties": {"user": ..., "password": ...}}; '
        "its t_user serves unless other users are given",
    )


def build_user_reader(spark: SparkSession, args: Namespace) -> TableReader:
    """Build a reader for the current users in Parquet, a running upsert job or the database."""
    if args.users:
        return lambda: spark.read.schema(USERS_SCHEMA).parquet(args.users)
    if args.live_users:
        return UserUpsert(spark, args.live_users).result
    return DatabaseUsers(_open_database(spark, args, "--users, --live-users"))


def add_store_options(parser: ArgumentParser) -> None:
    """Add the options used by ``build_result_store`` and ``build_user_reader``."""
    parser.add_argument(
        "--results", help="folder of the result table; default: in --database"
    )
    add_user_options(parser)


def build_result_store(spark: SparkSession, args: Namespace) -> ResultStore:
    """Build a result store in the ``--results`` directory, falling back to the database."""
    if args.results:
        return ResultTable(spark, args.results)
    store = DatabaseResultTable(_open_database(spark, args, "--results"))
    store.create_missing_tables()
    return store


def _open_database(
    spark: SparkSession, args: Namespace, alternative_flags: str
) -> Database:
    if not args.database:
        raise SystemExit(f"this job needs {alternative_flags} or --database")
    return Database(
        spark, **json.loads(Path(args.database).read_text(encoding="utf-8"))
    )
