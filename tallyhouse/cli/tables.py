"""CLI commands that operate on a directory of tables."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.catalog import table_jobs
from tallyhouse.cli import options
from tallyhouse.models.ages import AgeModel
from tallyhouse.models.repeat_purchase import RepeatPurchaseModel, build_buyer_histories
from tallyhouse.models.segments import SegmentModel, compute_buyer_rfm
from tallyhouse.plans.privacy.erasure import erase_deleted_users
from tallyhouse.sinks.folders import require_path_absent, write_new
from tallyhouse.sources.tables import read_table


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name on a directory of tables, and write or show its result."""
    job = table_jobs()[args.job]
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {param.name: param.default for param in optional_params}
    if unknown_params := sorted(dict(args.set).keys() - defaults):
        raise SystemExit(
            f"{args.job} takes the settings {list(defaults)}, not {unknown_params}"
        )
    job_kwargs = {
        name: _coerce_to_default_type(defaults[name], text) for name, text in args.set
    }
    if args.output:
        require_path_absent(spark, args.output)
        options.report(
            rows=write_new(job(spark, args.data, **job_kwargs), args.output).count()
        )
    else:
        job(spark, args.data, **job_kwargs).show(args.rows)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the buyers in a directory of tables with a saved model, without retraining."""
    require_path_absent(spark, args.output)
    orders = read_table(spark, args.data, "t_order")
    if args.kind == "segments":
        scored = SegmentModel.load(spark, args.model).assign(compute_buyer_rfm(orders))
    elif args.kind == "ages":
        scored = AgeModel.load(spark, args.model).estimate(orders)
    else:
        histories = build_buyer_histories(
            orders, read_table(spark, args.data, "t_user"), args.cutoff
        )
        scored = (
            RepeatPurchaseModel.load(spark, args.model)
            .score(histories)
            .select("uid", "score")
        )
    options.report(rows=write_new(scored, args.output).count())


def erase(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables that reference users to a new directory, excluding deleted users."""
    summary_df = erase_deleted_users(spark, args.data, args.output).orderBy(
        "table_name"
    )
    options.report(tables=[row.asDict() for row in summary_df.collect()])


def register(subparsers) -> None:
    """Register the table subcommands."""
    parser = options.add_command(subparsers, "run", run)
    parser.add_argument(
        "job", choices=sorted(table_jobs()), metavar="JOB", help="%(choices)s"
    )
    options.add_path_options(parser, "data")
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result here as Parquet"
    )
    options.add_key_value_option(parser, "--set", "a parameter of the job")
    options.add_row_limit_option(parser)

    options.add_path_options(
        options.add_command(subparsers, "erase", erase), "data", "output"
    )

    parser = options.add_command(subparsers, "score", score)
    parser.add_argument("kind", choices=["segments", "ages", "repeat-purchase"])
    options.add_path_options(parser, "model", "data", "output")
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=date.today(),
        help="the day from which a repeat purchase counts; default: today",
    )


def _coerce_to_default_type(default: object, text: str) -> object:
    return type(default)(text) if isinstance(default, int | float) else text
