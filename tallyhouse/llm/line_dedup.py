"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each document is a sequence of line ids. A suffix array over those sequences gives the longest run
starting at each line that also starts earlier, either in a preceding document or in the same one.
A unique line cannot be part of a duplicate run, so it only terminates the preceding suffixes, and
most lines never need to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import DOC_KEY, doc_key, text_or_empty, join_doc_results
from tallyhouse.llm.spans import (
    SPANS_DDL,
    SPANS_TYPE,
    merged,
    split_around_spans,
    iter_span_lists,
)
from tallyhouse.llm.suffix_array import (
    SUFFIX_KEY,
    compute_lcp_array,
    find_longest_previous_factors,
    build_suffix_array,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, materialize_and_clean_up

# Shorter text, such as a closing bracket or "Yes.", repeats by chance rather than by copying.
MIN_CHARS = 20


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the ``removed`` line spans and the deduplicated ``text``
    for each input row.

    A duplicate run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters,
    excluding each line's leading and trailing whitespace. The first occurrence is kept. Lines are
    split on ``\\n`` and compared exactly using 128-bit hashes; runs never cross documents.

    Null text stays null and, like empty text, counts as one empty line. Rows with the same id and
    text are treated as one document and share its result. Documents are ordered by id, nulls last,
    with ties broken by a digest of the text. Text is never truncated, extra columns are ignored,
    and empty input returns no rows.
    """
    n_lines = size(split(coalesce("doc.text", lit("")), "\n")).cast("bigint")
    deduplicated = _cut(docs.select("doc_id", "text"), min_lines, min_chars)
    return deduplicated.select(
        "doc.doc_id", n_lines.alias("n_lines"), "removed", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Replace ``text`` with the ``deduplicate_lines`` result, dropping rows that become blank."""
    deduplicated = _cut(docs, min_lines, min_chars)
    retained_docs = deduplicated.filter(
        (size("removed") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _cut(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each ``doc`` with its ``removed`` spans and deduplicated ``text``."""
    duplicate_runs = materialize_and_clean_up(lambda: _find_duplicate_runs(docs))

    @arrow_udf(f"text string, removed {SPANS_DDL}")
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = [
            (
                _remove_duplicate_runs(text, doc_runs, min_lines, min_chars)
                if text
                else (None, [])
            )
            for text, doc_runs in zip(texts.to_pylist(), iter_span_lists(runs))
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": SPANS_TYPE})
        )

    affected_text = when(col("runs").isNotNull(), col("doc.text"))
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    dedup_result = remove_runs.asNondeterministic()(affected_text, "runs")
    deduplicated = join_doc_results(docs, duplicate_runs).withColumn(
        "cut", dedup_result
    )
    return deduplicated.select(
        "doc", "cut.removed", coalesce("cut.text", "doc.text").alias("text")
    )


def _find_duplicate_runs(docs: DataFrame) -> DataFrame:
    """Collect ``runs`` per ``DOC_KEY``: the longest previously seen run starting at each line."""
    previous_factors = find_longest_previous_factors(
        compute_lcp_array(build_suffix_array(_find_repeated_lines(docs)))
    )
    run = struct(col("pos").alias("start"), (col("pos") + col("length")).alias("end"))
    return previous_factors.groupBy(*DOC_KEY).agg(collect_list(run).alias("runs"))


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as symbols for ``build_suffix_array``."""
    hashes = transform(split(text_or_empty(), "\n"), _line_hash)
    sequences = docs.select(*doc_key(), hashes.alias("lines")).dropDuplicates(DOC_KEY)
    exploded_lines = sequences.select(
        *DOC_KEY, posexplode("lines").alias("pos", "line")
    )
    lines = materialize(exploded_lines.select(*SUFFIX_KEY, "line.*"))
    duplicate_hashes = (
        lines.groupBy("major").count().filter("count > 1").select("major")
    )
    return lookup_join(lines, materialize(duplicate_hashes), ["major"], "left_semi")


def _line_hash(line: Column) -> Column:
    return struct(xxhash64(line).alias("major"), xxhash64(lit(1), line).alias("minor"))


def _remove_duplicate_runs(
    text: str, runs: Iterable[tuple[int, int]], min_lines: int, min_chars: int
) -> tuple[str, list[tuple[int, int]]]:
    lines = text.split("\n")
    cumulative_chars = list(
        accumulate((len(line.strip()) for line in lines), initial=0)
    )
    removed_spans = merged(
        (start, end)
        for start, end in runs
        if end - start >= min_lines
        and cumulative_chars[end] - cumulative_chars[start] >= min_chars
    )
    return (
        "\n".join(
            line
            for segment in split_around_spans(lines, removed_spans)
            for line in segment
        ),
        removed_spans,
    )
