"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.cli import options
from tallyhouse.functions.keys import ROW_NUMBER_DIGITS
from tallyhouse.plans.export.cell_files import export_files
from tallyhouse.plans.export.pairs import KeyedUserOrders
from tallyhouse.plans.export.puts import (
    DEFAULT_COPIES,
    PUT_ROWS_SCHEMA,
    put_user_orders,
)
from tallyhouse.plans.ingest.folder_sync import SyncedOrderTable
from tallyhouse.plans.ingest.publishing import (
    click_messages,
    order_messages,
    publish_files,
)
from tallyhouse.plans.ingest.typed_tables import (
    load_order_folder,
    load_user_files,
    open_order_table,
)
from tallyhouse.plans.store.loads import CellTable
from tallyhouse.plans.store.reads import scan_range
from tallyhouse.plans.store.user_changes import write_with_user_updates
from tallyhouse.plans.totals.catch_up import merge_topics
from tallyhouse.plans.totals.repairs import resend_repaired
from tallyhouse.plans.totals.stored import decode_totals
from tallyhouse.sinks.folders import read_folders, require_path_absent, write_new
from tallyhouse.sinks.keyed import KeyedTable, create_hbase_sink
from tallyhouse.sinks.quarantine import Quarantine
from tallyhouse.sinks.results import ResultTable
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.sources.messages import DEAD_LETTERS_SCHEMA
from tallyhouse.sources.tables import (
    CELLS_SCHEMA,
    ORDERS_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
)
from tallyhouse.sources.text_files import read_lines


def export(spark: SparkSession, args: Namespace) -> None:
    """Export user and order text files as sorted cell files with unique row keys."""
    require_path_absent(spark, args.output)
    quarantine = Quarantine(spark, args.quarantine)
    users = read_lines(spark, args.users)
    orders = read_lines(spark, args.orders)
    exported_pairs = export_files(users, orders, args.output, quarantine, args.digits)
    _report_keyed_pairs(exported_pairs, quarantine)


def load(spark: SparkSession, args: Namespace) -> None:
    """Bulk load an export into the wide-column table, atomically and idempotently."""
    written_at = _open_cell_table(spark, args).load_files(args.export)
    options.report(loaded=written_at is not None)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the wide-column table, dropping cell versions superseded by later loads."""
    table = CellTable(spark, args.table)
    table.compact()
    options.report(cells=table.read().count())


def append(spark: SparkSession, args: Namespace) -> None:
    """Append missing user-days to the wide-column table from Parquet users and orders."""
    quarantine = Quarantine(spark, args.quarantine)
    table = _open_cell_table(spark, args)
    new_pairs = table.append_missing(
        *_read_users_and_orders(spark, args), quarantine, args.digits
    )
    _report_keyed_pairs(new_pairs, quarantine)


def put(spark: SparkSession, args: Namespace) -> None:
    """Join Parquet users and orders, and write numbered copies of each row to a keyed table."""
    quarantine = Quarantine(spark, args.quarantine)
    if args.hbase:
        sink = create_hbase_sink(args.hbase, args.table)
    else:
        sink = KeyedTable(spark, args.table, PUT_ROWS_SCHEMA)
    put_user_orders(*_read_users_and_orders(spark, args), sink, quarantine, args.copies)
    options.report(rejected=quarantine.counts)


def apply_user_updates(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the wide-column table's cells with user updates and deletes applied."""
    updates = spark.read.schema(USER_UPDATES_SCHEMA).parquet(args.updates)
    cells = write_with_user_updates(
        CellTable(spark, args.table).read(), updates, args.output
    )
    options.report(cells=cells.count())


def scan(spark: SparkSession, args: Namespace) -> None:
    """Show the current cells in a row key range of the wide-column table."""
    cells = scan_range(CellTable(spark, args.table).read(), args.start, args.stop)
    cells.orderBy("rowkey", "col_family", "qualifier").show(args.rows, truncate=False)


def ingest_users(spark: SparkSession, args: Namespace) -> None:
    """Ingest user text files into a new typed table."""
    quarantine = Quarantine(spark, args.quarantine)
    users = load_user_files(
        read_lines(spark, args.files, args.root), args.table, quarantine
    )
    options.report(rows=users.count(), rejected=quarantine.counts)


def ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Ingest order text files into the typed table, replacing the rows of any reloaded file."""
    quarantine = Quarantine(spark, args.quarantine)
    table = open_order_table(spark, args.table)
    orders = load_order_folder(args.files, table, quarantine, args.root)
    options.report(rows=orders.count(), rejected=quarantine.counts)


def sync_orders(spark: SparkSession, args: Namespace) -> None:
    """Sync an order table with a directory tree of text files, reading only changed files."""
    quarantine = Quarantine(spark, args.quarantine)
    table = SyncedOrderTable(spark, args.table)
    files = table.sync(args.root, quarantine)
    if args.compact:
        table.compact()
    options.report(files=files, rejected=quarantine.counts)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish click and order text files as keyed messages to their respective topics."""
    quarantine = Quarantine(spark, args.quarantine)
    clicks = read_lines(spark, args.clicks)
    orders = read_lines(spark, args.orders)
    publish_files(
        clicks, orders, *options.topics(spark, args), quarantine, args.delivery
    )
    if args.echo:
        for messages in (click_messages(clicks), order_messages(orders)):
            messages.select("msg_key", "msg_value").show(args.echo, truncate=False)
    options.report(rejected=quarantine.counts)


def resend(spark: SparkSession, args: Namespace) -> None:
    """Repair and republish dead-letter messages that have an unambiguous fix."""
    dlq_df = read_folders(
        spark, [args.dead_letters], StructType.fromDDL(DEAD_LETTERS_SCHEMA)
    )
    repairs = resend_repaired(dlq_df, *options.topics(spark, args), args.delivery)
    options.report(
        letters=repairs.count(), resent=repairs.dropna(subset="repaired_value").count()
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge messages not processed by a previous catch-up into the result table."""
    require_path_absent(spark, args.report)
    quarantine = Quarantine(spark, args.quarantine)
    users = options.build_user_reader(spark, args)()
    table = ResultTable(spark, args.results)
    changes = merge_topics(*options.topics(spark, args), users, table, quarantine)
    report_df = write_new(changes, args.report)
    options.report(changed_keys=report_df.count(), rejected=quarantine.counts)


def show_totals(spark: SparkSession, args: Namespace) -> None:
    """Show the result table as typed totals, optionally filtered to one key."""
    totals = decode_totals(options.build_result_store(spark, args).read(), args.key)
    totals.orderBy("result_key").show(args.rows, truncate=False)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List a table's superseded data directories from previous runs, for manual cleanup."""
    options.report(
        folders=SnapshotTable(spark, args.table, "any_column string").unused_folders()
    )


def register(subparsers) -> None:
    """Register the batch subcommands."""
    parser = options.add_command(subparsers, "export", export)
    options.add_path_options(parser, "users", "orders", "output", "quarantine")
    _add_digits_option(parser)

    parser = options.add_command(subparsers, "load", load)
    options.add_path_options(parser, "export", "table")
    _add_earlier_cells_option(parser)

    for name, handler in (("compact", compact), ("unused-folders", unused_folders)):
        options.add_path_options(
            options.add_command(subparsers, name, handler), "table"
        )

    parser = options.add_command(subparsers, "append", append)
    options.add_path_options(parser, "users", "orders", "table", "quarantine")
    _add_earlier_cells_option(parser)
    _add_digits_option(parser)

    parser = options.add_command(subparsers, "put", put)
    options.add_path_options(parser, "users", "orders", "table", "quarantine")
    parser.add_argument(
        "--copies", type=int, default=DEFAULT_COPIES, help="default: %(default)s"
    )
    parser.add_argument(
        "--hbase", metavar="HOST", help="a gateway on which --table names a table"
    )

    parser = options.add_command(subparsers, "apply-user-updates", apply_user_updates)
    options.add_path_options(parser, "table", "updates", "output")

    parser = options.add_command(subparsers, "scan", scan)
    options.add_path_options(parser, "table")
    parser.add_argument("--start", help="first row key")
    parser.add_argument("--stop", help="row key before which to stop")
    options.add_row_limit_option(parser)

    for name, handler in (
        ("ingest-users", ingest_users),
        ("ingest-orders", ingest_orders),
    ):
        parser = options.add_command(subparsers, name, handler)
        options.add_path_options(parser, "files", "table", "quarantine")
        options.add_root_option(parser)

    parser = options.add_command(subparsers, "sync-orders", sync_orders)
    options.add_path_options(parser, "root", "table", "quarantine")
    parser.add_argument(
        "--compact", action="store_true", help="then rewrite it without old rows"
    )

    parser = options.add_command(subparsers, "publish", publish)
    options.add_path_options(parser, "clicks", "orders", "quarantine")
    options.add_topic_options(parser)
    parser.add_argument(
        "--delivery", help="a name under which a failed run can be repeated"
    )
    parser.add_argument(
        "--echo", type=int, metavar="N", help="also print N messages per topic"
    )

    parser = options.add_command(subparsers, "resend", resend)
    options.add_path_options(parser, "dead-letters")
    options.add_topic_options(parser)
    parser.add_argument(
        "--delivery", required=True, help="a name for this set of letters"
    )

    parser = options.add_command(subparsers, "catch-up", catch_up)
    options.add_path_options(parser, "results", "report", "quarantine")
    options.add_topic_options(parser)
    options.add_user_options(parser)

    parser = options.add_command(subparsers, "show-totals", show_totals)
    options.add_store_options(parser)
    parser.add_argument("--key", help="for example click+p1 or buy+30")
    options.add_row_limit_option(parser)


def _add_digits_option(parser) -> None:
    parser.add_argument(
        "--digits", type=int, default=ROW_NUMBER_DIGITS, help="row number width"
    )


def _add_earlier_cells_option(parser) -> None:
    parser.add_argument(
        "--earlier", metavar="FOLDER", help="Parquet cells to start a new table"
    )


def _report_keyed_pairs(pairs: KeyedUserOrders, quarantine: Quarantine) -> None:
    exceeds_padding = pairs.outgrew_padding
    options.report(
        rows=pairs.count, outgrew_padding=exceeds_padding, rejected=quarantine.counts
    )


def _open_cell_table(spark: SparkSession, args: Namespace) -> CellTable:
    initial_cells = (
        spark.read.schema(CELLS_SCHEMA).parquet(args.earlier) if args.earlier else None
    )
    return CellTable(spark, args.table, initial_cells)


def _read_users_and_orders(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    users = spark.read.schema(USERS_SCHEMA).parquet(args.users)
    return users, spark.read.schema(ORDERS_SCHEMA).parquet(args.orders)
