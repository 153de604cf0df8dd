"""Remove long byte strings that occur more than once in the corpus.

Implements the exact-substring deduplication of Lee et al. ("Deduplicating Training Data Makes
Language Models Better", 2022). Suffixes only need to be ordered up to the length threshold, so a
radix sort suffices. To distribute the sort without shuffling one window per byte:

1. Split texts into chunks (``pieces``) whose windows share an anchor (see ``radix``). Drop chunks
   whose anchor occurs only once, since they cannot contain a repeated window.
2. Deduplicate the remaining chunks and partition them by anchor to co-locate equal windows. Chunks
   with a hot anchor are split again using longer anchors.
3. Radix-sort the chunk suffixes within each task. Groups that are still equal at the threshold are
   the repeated windows; hashes only determine which task sorts a suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    DOC_KEY,
    doc_key,
    select_with_barrier,
    text_or_empty,
    join_doc_results,
)
from tallyhouse.llm.radix import iter_anchored_chunks, flag_repeated_suffixes
from tallyhouse.llm.ragged import Ragged, changes
from tallyhouse.llm.spans import SPANS_DDL, SPANS_TYPE, merged, iter_span_lists
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, materialize_and_clean_up, shuffles_released

WINDOW_BYTES = 200

# Average chunk bytes per sort, and the maximum that a single anchor may contribute.
_SORT_BYTES = 2**22
_POSITION_SCHEMA = "doc_no bigint, doc_digest bigint, start int"


def remove_repeated_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if any window covering it also occurs elsewhere in the input, in the
    same text or another. All occurrences are removed, so no tie-breaking is needed. Windows may
    overlap but never cross texts. ``kept`` is binary because a span may end inside a character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Duplicate rows
    count as repeats of each other. Texts are not truncated, null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with_spans = _with_removed_spans(
        texts, window_bytes, col("doc.doc_id").alias("doc_id")
    )
    n_bytes = length("bytes").cast("bigint").alias("n_bytes")
    return with_spans.select(
        "doc_id", n_bytes, "removed", _remove_byte_spans("removed").alias("kept")
    )


def drop_repeated_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Deduplicate texts as in ``remove_repeated_substrings``, dropping rows that become blank.

    Spans are expanded to character boundaries so the texts remain valid UTF-8.
    """
    aligned_spans = transform(
        "removed",
        lambda span: struct(
            _align_to_char_boundary(span.start, step=-1).alias("start"),
            _align_to_char_boundary(span.end, step=1).alias("end"),
        ),
    )
    is_unchanged = F.size("removed") == 0
    text = when(is_unchanged, col("doc.text")).otherwise(
        _remove_byte_spans("widened").cast("string")
    )
    with_spans = _with_removed_spans(docs, window_bytes, col("doc")).withColumn(
        "widened", aligned_spans
    )
    deduplicated = select_with_barrier(
        with_spans, col("doc").withField("text", text).alias("doc"), "removed"
    )
    return deduplicated.filter(is_unchanged | col("doc.text").rlike(r"\S")).select(
        "doc.*"
    )


def _with_removed_spans(docs: DataFrame, window: int, passthrough: Column) -> DataFrame:
    """Return ``passthrough`` (selected from ``doc``), ``bytes`` and ``removed`` spans per row."""
    if window < 1:
        raise ValueError("a window has at least one byte")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with shuffles_released(docs.sparkSession):
        removed_spans = materialize_and_clean_up(
            lambda: _find_spans_to_remove(texts, window)
        )
    return select_with_barrier(
        join_doc_results(docs, removed_spans),
        passthrough,
        col("doc.text").cast("binary").alias("bytes"),
        coalesce("removed", F.array()).alias("removed"),
    )


def _find_spans_to_remove(texts: DataFrame, window: int) -> DataFrame:
    gram = math.ceil(window / 3)
    candidates = materialize_and_clean_up(
        lambda: _find_shared_anchor_chunks(texts, window, gram)
    )
    pieces = _split_hot_anchors(candidates, window, gram)
    repeated_ranges = materialize(_find_repeated_ranges(pieces, window))
    return _merge_spans_by_document(
        lookup_join(pieces.drop("bytes", "anchor"), repeated_ranges, ["piece"], "inner")
    )


def _find_shared_anchor_chunks(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, including their bytes."""

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in iter_anchored_chunks(
                Ragged.of_texts(batch["text"]), window, gram
            ):
                int_columns = [
                    array.astype(np.int32)
                    for array in (chunks.start, chunks.size, chunks.sightings)
                ]
                keys = batch.select(DOC_KEY).take(chunks.row).columns
                names = [*DOC_KEY, "start", "size", "sightings", "anchor"]
                yield pa.record_batch([*keys, *int_columns, chunks.anchor], names)

    schema = f"{_POSITION_SCHEMA}, size int, sightings int, anchor bigint"
    locations = materialize(
        texts.select(*doc_key(), "text").mapInArrow(locate_chunks, schema)
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    shared_anchors = materialize(anchor_counts.filter("sightings > 1").select("anchor"))
    chunk_list = sort_array(collect_set(struct("start", "size", "anchor"))).alias(
        "pieces"
    )
    candidates = lookup_join(
        locations.drop("sightings"), shared_anchors, ["anchor"], "left_semi"
    )
    chunks_by_doc = candidates.groupBy(*DOC_KEY).agg(chunk_list)
    source_docs = join_doc_results(texts, materialize(chunks_by_doc), "inner")
    text_bytes = col("doc.text").cast("binary").alias("text")
    exploded = select_with_barrier(source_docs, *DOC_KEY, text_bytes, "pieces").select(
        "*", inline("pieces")
    )
    chunk_bytes = substring("text", col("start") + 1, col("size")).alias("bytes")
    return _named(exploded.select(*DOC_KEY, "start", "anchor", chunk_bytes))


def _named(pieces: DataFrame) -> DataFrame:
    """Add each chunk's ``size`` and a ``piece`` id holding the first 128 bits of its SHA-256."""
    content_hash = unhex(substring(sha2("bytes", 256), 1, 32))
    return pieces.withColumns({"piece": content_hash, "size": length("bytes")})


def _split_hot_anchors(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Split chunks until each anchor's distinct chunks fit in one sort, preserving all windows.

    A passage shared by many texts causes skew because all its contexts map to one anchor. Longer
    anchors include more context, and an anchor as long as the window identifies a single window.
    """
    completed = []
    while gram < window:
        by_anchor = (
            pieces.select("anchor", "piece", "size").distinct().groupBy("anchor")
        )
        oversized = by_anchor.agg(F.sum("size").alias("size")).filter(
            col("size") > _SORT_BYTES
        )
        hot_anchors = materialize(oversized.select("anchor"))
        if hot_anchors.isEmpty():
            break
        gram = window - (window - gram) // 4
        completed.append(lookup_join(pieces, hot_anchors, ["anchor"], "left_anti"))
        pieces = _divided(
            lookup_join(pieces, hot_anchors, ["anchor"], "left_semi"), window, gram
        )
    return reduce(DataFrame.unionByName, completed, pieces)


def _divided(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, base_offsets = (
                batch["bytes"].to_pylist(),
                batch["start"].to_numpy(),
            )
            for chunks in iter_anchored_chunks(
                Ragged.of_texts(batch["bytes"]), window, gram
            ):
                spans = zip(
                    chunks.row.tolist(), chunks.start.tolist(), chunks.size.tolist()
                )
                chunk_bytes = pa.array(
                    [contents[row][start : start + size] for row, start, size in spans],
                    pa.binary(),
                )
                starts = (base_offsets[chunks.row] + chunks.start).astype(np.int32)
                keys = batch.select(DOC_KEY).take(chunks.row).columns
                names = [*DOC_KEY, "start", "anchor", "bytes"]
                yield pa.record_batch(
                    [*keys, starts, chunks.anchor, chunk_bytes], names
                )

    source_chunks = pieces.select(*DOC_KEY, "start", "bytes")
    return materialize(
        _named(
            source_chunks.mapInArrow(
                split_chunks, f"{_POSITION_SCHEMA}, anchor bigint, bytes binary"
            )
        )
    )


def _find_repeated_ranges(pieces: DataFrame, window: int) -> DataFrame:
    """Return the byte ranges [``low``, ``high``) covered by repeated windows in each ``piece``."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        contents = Ragged.of_texts(shard["bytes"].combine_chunks())
        suffixes = contents.window_starts(window)
        chunk_indices = suffixes.owners
        buckets = np.cumsum(changes(shard["anchor"].to_numpy())) - 1
        is_repeated = flag_repeated_suffixes(
            contents.values, suffixes.values, buckets[chunk_indices], window
        )
        # Chunks were deduplicated, so flag every window of a chunk that occurred more than once.
        is_repeated |= shard["count"].to_numpy()[chunk_indices] > 1
        run_offsets = np.append(
            np.flatnonzero(changes(chunk_indices, is_repeated)), len(chunk_indices)
        )
        runs = np.flatnonzero(is_repeated[run_offsets[:-1]])
        rows = chunk_indices[run_offsets[runs]]
        low, high = (run_offsets[[runs, runs + 1]] - suffixes.offsets[rows]).astype(
            np.int32
        )
        return pa.table(
            {"piece": shard["piece"].take(rows), "low": low, "high": high + window - 1}
        )

    n_shards = math.ceil((pieces.agg(F.sum("size")).first()[0] or 1) / _SORT_BYTES)
    distinct_chunks = pieces.groupBy("anchor", "piece", "bytes").count()
    sharded = distinct_chunks.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_repeats, "piece binary, low int, high int"
    )


def _merge_spans_by_document(repeated_ranges: DataFrame) -> DataFrame:
    """Merge the repeated ranges into a ``removed`` span array for each ``DOC_KEY``."""

    @arrow_udf(SPANS_DDL)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        return pa.array(list(map(merged, iter_span_lists(spans))), SPANS_TYPE)

    span = struct(col("start") + col("low"), col("start") + col("high"))
    return repeated_ranges.groupBy(*DOC_KEY).agg(
        merge_spans_udf(collect_set(span)).alias("removed")
    )


def _align_to_char_boundary(place: Column, step: int) -> Column:
    """Align an offset in ``bytes`` to the nearest character boundary in direction ``step``."""
    boundary = place + 3 * step
    for offset in (place + 2 * step, place + step, place):
        is_continuation_byte = substring("bytes", offset + 1, 1).between(
            b"\x80", b"\xbf"
        )
        boundary = when(is_continuation_byte, boundary).otherwise(offset)
    return boundary


def _remove_byte_spans(spans: str) -> Column:
    """Remove merged spans from ``bytes``. Relies on Spark joining strings without decoding them."""
    starts = array_prepend(col(spans)["end"], 0)
    ends = array_append(col(spans)["start"], length("bytes"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
