"""Command-line interface. Set the master, memory and shared directory via ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.cli import batch, streams, tables


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all web shop commands."""
    registrars = [module.register for module in (batch, streams, tables)]
    return build_command_parser("tallyhouse", tallyhouse.__doc__, *registrars)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``tallyhouse`` CLI."""
    execute(build_parser(), argv)


def build_command_parser(
    name: str, description: str, *registrars: Callable
) -> argparse.ArgumentParser:
    """Build a parser with the registrars' subcommands, each of which sets a ``run`` handler."""
    parser = argparse.ArgumentParser(
        prog=name,
        description=description,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web pages"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for register in registrars:
        register(subparsers)
    return parser


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run one command. Exceptions propagate so that a failed job exits with a non-zero status."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tallyhouse.__name__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"{parser.prog} {args.command}")
    args.run(builder.config("spark.ui.enabled", args.spark_ui).getOrCreate(), args)
