"""Layouts and parsing for the shop's three comma-separated file feeds.

Input DataFrames have ``file_name``, a 1-based ``line_no`` and ``line_text``. They are read from a
folder of text files (``sources.text_files``) or from a landing table of such files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, size, when

from tallyhouse.functions.text import has_fields, split_fields
from tallyhouse.operators.parsing import with_parsed

REJECTED_LINES_SCHEMA = (
    "feed string, file_name string, line_no bigint, line_text string, "
    "field_count int, reason string"
)


@dataclass(frozen=True)
class Feed:
    """A feed's file layout. All listed fields are required; extra fields are ignored."""

    name: str
    fields: tuple[str, ...]
    has_header: bool

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    def is_skipped(self) -> Column:
        """Return whether a line is in the header position, regardless of its content."""
        return (col("line_no") == 1) if self.has_header else lit(False)

    def field(self, name: str) -> Column:
        """Extract the named field from the ``fields`` array."""
        return get("fields", self.fields.index(name))

    def fault(self) -> Column:
        """Return the rejection reason for a split line, or null if it is valid."""
        field_count = size("fields")
        return when(field_count == 0, "blank").when(
            field_count < len(self.fields), "too_few_fields"
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Drop header lines and split the rest into a ``fields`` array."""
        return with_parsed(
            lines.filter(~self.is_skipped()), fields=split_fields("line_text")
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse valid lines into file name, line number and one string column per field."""
        valid_lines = self.split(lines).filter(self.fault().isNull())
        fields = [self.field(name).alias(name) for name in self.fields]
        return valid_lines.select("file_name", "line_no", *fields)

    def rejected(
        self, lines: DataFrame, extra_reason: Column | None = None
    ) -> DataFrame:
        """Return lines with too few fields or a non-null ``extra_reason``, with the reason."""
        if extra_reason is None:
            reason = self.fault()
            lines = lines.filter(~has_fields("line_text", len(self.fields)))
        else:
            reason = self.fault().otherwise(extra_reason)
        validated = self.split(lines).select(
            lit(self.name).alias("feed"),
            "file_name",
            "line_no",
            "line_text",
            size("fields").alias("field_count"),
            reason.alias("reason"),
        )
        return validated.filter(col("reason").isNotNull())


# Each feed's fields, in the order they appear on a line.
USER_FEED = Feed(
    "user", ("uid", "age", "sex", "active_date", "limit"), has_header=False
)
ORDER_FEED = Feed(
    "order", ("uid", "buy_time", "price", "qty", "cate_id", "discount"), has_header=True
)
CLICK_FEED = Feed("click", ("uid", "click_time", "pid"), has_header=True)
