"""Line-level and file-level data quality audits for the input files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyhouse.functions.text import has_fields, money
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.feeds import CLICK_FEED, ORDER_FEED, USER_FEED, Feed
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def malformed_lines(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return lines that are blank, have too few fields or contain an invalid order amount."""
    amount = money(ORDER_FEED.field("price")) - money(ORDER_FEED.field("discount"))
    extra_checks = {ORDER_FEED: when(amount.isNull(), "bad_amount")}
    rejected = [
        feed.rejected(lines, extra_checks.get(feed))
        for feed, lines in lines_by_feed.items()
    ]
    return reduce(DataFrame.unionByName, rejected)


def write_malformed_lines(
    lines_by_feed: Mapping[Feed, DataFrame], output_path: str
) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """Write malformed lines to a new directory and return them with counts by feed and reason."""
    written = write_new(malformed_lines(lines_by_feed), output_path)
    count_rows = written.groupBy("feed", "reason").count().collect()
    counts = {(feed, reason): count for feed, reason, count in sorted(count_rows)}
    for (feed, reason), count in counts.items():
        log.info("%d %s lines quarantined as %s", count, feed, reason)
    return written, counts


def summarize_file_loads(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count skipped, accepted and rejected lines per file, and check header placement."""
    summaries = [_summarize_feed(feed, lines) for feed, lines in lines_by_feed.items()]
    return reduce(DataFrame.unionByName, summaries)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines that would break the export, publisher or totals, with reasons."""
    output_path = f"{new_scratch_path(spark, 'malformed-lines')}/table"
    return write_malformed_lines(_read_feed_lines(spark, data_dir), output_path)[0]


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and missing, duplicate or misplaced headers for each file."""
    return summarize_file_loads(_read_feed_lines(spark, data_dir))


def _read_feed_lines(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    tables = {
        USER_FEED: "user_lines",
        ORDER_FEED: "order_lines",
        CLICK_FEED: "click_lines",
    }
    return {feed: read_table(spark, data_dir, name) for feed, name in tables.items()}


def _summarize_feed(feed: Feed, lines: DataFrame) -> DataFrame:
    is_data = ~feed.is_skipped()
    is_header = col("line_text").isin(feed.header, BYTE_ORDER_MARK + feed.header)
    has_all_fields = has_fields("line_text", len(feed.fields))
    return lines.groupBy(lit(feed.name).alias("feed"), "file_name").agg(
        F.count("*").alias("line_count"),
        count_if(~is_data).alias("skipped"),
        count_if(is_data & has_all_fields).alias("accepted"),
        count_if(is_data & ~has_all_fields).alias("rejected"),
        count_if(is_data & has_fields("line_text", len(feed.fields) + 1)).alias(
            "overlong"
        ),
        bool_or(is_header & (col("line_no") == 1)).alias("has_header"),
        count_if(is_header & is_data).alias("stray_headers"),
    )
