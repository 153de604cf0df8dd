"""Utilities for half-open (start, end) spans within a document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from tallyhouse.llm.ragged import lengths_to_offsets

SPANS_DDL = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def iter_span_lists(column: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Yield each row of a ``SPANS_DDL`` column as a list of spans, treating nulls as empty."""
    starts, ends = (field.to_numpy() for field in column.flatten().flatten())
    for row_start, row_end in pairwise(
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    ):
        yield list(
            zip(starts[row_start:row_end].tolist(), ends[row_start:row_end].tolist())
        )


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged_spans: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            start, previous_end = merged_spans.pop()
            end = max(end, previous_end)
        merged_spans.append((start, end))
    return merged_spans


def split_around_spans(
    sequence: Sequence, spans: Sequence[tuple[int, int]]
) -> list[Sequence]:
    """Return the slices before, between and after ``spans``, which must already be merged."""
    padded_spans = [(0, 0), *spans, (len(sequence), len(sequence))]
    return [sequence[end:start] for (_, end), (start, _) in pairwise(padded_spans)]


def total_span_length(spans: str) -> Column:
    """Sum the span lengths in each row of a column of merged spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
