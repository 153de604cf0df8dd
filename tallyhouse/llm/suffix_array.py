"""A generalized suffix array over symbol sequences, with one DataFrame row per suffix.

Each symbol has a ``DOC_KEY``, a position ``pos`` in that document, and a (``major``, ``minor``)
value. Positions may have gaps; a suffix ends at the first gap, and ``room`` holds its length.

To avoid skew, no step groups by symbol. Sorts spread even equal suffixes across tasks, and windows
and joins are keyed by document or array index, so a third of all rows can safely share one value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import DOC_KEY
from tallyhouse.llm.ragged import changes
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.scratch import materialize

SUFFIX_KEY = [*DOC_KEY, "pos"]

# Columns holding the start index of a sorted row's equivalence class, mapped to the class keys.
_CLASS_STARTS = {"major_start": ["major"], "pair_start": ["major", "minor"]}
_PASSTHROUGH_COLUMNS = [*SUFFIX_KEY, "room", "stretch", "names"]
_BLOCK_SIZE = 2**12
_RESOLVED_SCHEMA = (
    "doc_no bigint, doc_digest bigint, pos int, place bigint, length int, lcp int"
)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort suffixes by prefix doubling (Manber and Myers, 1990), breaking ties by position.

    Returns ``SUFFIX_KEY``, ``room``, the zero-based array index ``place``, and the prefix ranks
    ``names``. ``names[h]`` is the index of the first suffix with the same ``2 ** h``-symbol prefix,
    and the last entry is the index of the first equal suffix. Each round sorts only the suffixes
    that are long enough to be reordered.
    """
    segment_id = col("pos") - row_number().over(_text_order_window())
    segment_window = Window.partitionBy(*DOC_KEY, "unbroken")
    suffixes = symbols.withColumn("unbroken", segment_id).withColumns(
        {
            "room": F.max("pos").over(segment_window) - col("pos") + 1,
            "stretch": count("*").over(segment_window),
            "names": array().cast("array<bigint>"),
        }
    )
    active = _named(_rank_pairs(suffixes), shift=lit(0))
    completed = []
    width = 1
    max_length = active.agg(F.max("room")).first()[0] or 0
    while width < max_length:
        rank = element_at("names", -1)
        next_rank = when(
            col("room") > width, lead(rank, width).over(_text_order_window())
        )
        long_segments = reduce(DataFrame.union, completed, active).filter(
            col("stretch") >= width
        )
        pairs = long_segments.withColumns(
            {"major": rank, "minor": next_rank.otherwise(-1)}
        )
        completed.append(active.filter(col("room") < width))
        # An equivalence class is re-sorted in full or not at all, so it keeps its index range.
        reranked = _rank_pairs(pairs.filter(col("room") >= width))
        active = _named(reranked, shift=col("major") - col("major_start"))
        width = 2 * width
    return reduce(DataFrame.union, completed, active).drop("stretch")


def compute_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return ``SUFFIX_KEY``, ``place`` and ``lcp`` (common prefix length with the previous suffix).

    The prefix ranks bound each length within a factor of two. If both suffixes continue the pair
    from one position earlier, their match ends where that pair's does. Only the remaining pairs are
    compared symbol by symbol, which takes at most ``n log n`` work (Kärkkäinen et al.,
    "Permuted Longest-Common-Prefix Array", 2009).
    """
    pairs = materialize(_compute_lcp_bounds(suffixes))
    first_symbols = pairs.select(*SUFFIX_KEY, "head")
    offset = explode(sequence("at_least", col("at_most") - 1)).alias("offset")
    probes = pairs.filter("NOT continues AND at_least < at_most").select(
        *SUFFIX_KEY, "before", offset
    )
    pair_keys = inline(array(struct(*SUFFIX_KEY), "before"))
    probe_sides = probes.select(
        struct(*SUFFIX_KEY).alias("suffix"), "offset", pair_keys
    )
    mismatches = (
        probe_sides.withColumn("pos", col("pos") + col("offset"))
        .join(first_symbols, SUFFIX_KEY)
        .groupBy("suffix", "offset")
        .agg((F.min("head") != F.max("head")).alias("differs"))
        .filter("differs")
        .groupBy(*[col("suffix")[name].alias(name) for name in SUFFIX_KEY])
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = when(~col("continues"), col("pos") + coalesce("mismatch", "at_most"))
    lcp = last(match_end, ignorenulls=True).over(_text_order_window()) - col("pos")
    return pairs.join(mismatches, SUFFIX_KEY, "left").select(
        *SUFFIX_KEY, "place", lcp.alias("lcp")
    )


def find_longest_previous_factors(lcp_array: DataFrame) -> DataFrame:
    """Return ``SUFFIX_KEY`` and the ``length`` of the longest prefix that also occurs earlier.

    Suffixes sharing ``d`` symbols form an array interval in which every ``lcp`` is at least ``d``,
    and all but the earliest have a previous factor of that length. Intervals are resolved block by
    block. If an interval crosses a block boundary, only its earliest member is carried into the
    next pass, which groups blocks into larger ones. Four passes cover 2 ** 48 suffixes.
    """
    factors, unresolved, block_size = [], lcp_array, 1
    while True:
        block_size *= _BLOCK_SIZE
        blocks = unresolved.withColumn(
            "block", expr(f"place div {block_size}")
        ).groupBy("block")
        resolved = materialize(blocks.applyInArrow(_resolve_block, _RESOLVED_SCHEMA))
        factors.append(resolved.filter("length > 0"))
        if resolved.filter(col("place") >= block_size).count() == 0:
            break
        unresolved = resolved.filter("lcp IS NOT NULL")
    return (
        reduce(DataFrame.union, factors)
        .groupBy(*SUFFIX_KEY)
        .agg(F.max("length").alias("length"))
    )


def _text_order_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("pos")


def _named(ranked: DataFrame, shift: Column) -> DataFrame:
    with_prefix_rank = ranked.withColumn(
        "names", array_append("names", col("pair_start") + shift)
    )
    return materialize(
        with_prefix_rank.select(
            *_PASSTHROUGH_COLUMNS, (col("place") + shift).alias("place")
        )
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Sort by (``major``, ``minor``) and add each row's index ``place`` and ``_CLASS_STARTS``.

    Each task numbers its own range partition. One summary row per partition then provides its
    global offset and the start of any equivalence class that began in an earlier partition.
    """
    rows = pairs.select(*_PASSTHROUGH_COLUMNS, "major", "minor")
    rank_fields_ddl = "".join(
        f", {name} bigint" for name in ("range", "place", *_CLASS_STARTS)
    )
    sorted_rows = sort_balanced(rows, ["major", "minor", *SUFFIX_KEY])
    local_ranks = materialize(
        sorted_rows.mapInArrow(
            _rank_within_range, rows.schema.toDDL() + rank_fields_ddl
        )
    )
    boundary_aggs = [
        struct(F.min(struct(*key)), F.max(struct(*key)), F.max(name)).alias(name)
        for name, key in _CLASS_STARTS.items()
    ]
    range_stats = sorted(
        local_ranks.groupBy("range")
        .agg(count("*").alias("size"), *boundary_aggs)
        .collect()
    )
    offsets = list(accumulate((row.size for row in range_stats), initial=0))[:-1]
    offset_data = {"range": [row.range for row in range_stats], "offset": offsets}
    global_ranks = {"place": col("offset") + col("place")}
    for name in _CLASS_STARTS:
        offset_data[f"first_{name}"] = list(
            _iter_first_class_starts(offsets, [row[name] for row in range_stats])
        )
        class_start = col("offset") + col(name)
        global_ranks[name] = when(col(name) == 0, col(f"first_{name}")).otherwise(
            class_start
        )
    offset_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in offset_data.items()}
    )
    with_offsets = local_ranks.join(
        broadcast(rows.sparkSession.createDataFrame(offset_table)), "range"
    )
    return with_offsets.withColumns(global_ranks)


def _iter_first_class_starts(
    offsets: Iterable[int], boundaries: Iterable[tuple]
) -> Iterator[int]:
    """Yield the global start index of the first equivalence class in each range partition."""
    last_key, last_start = None, 0
    for offset, (min_key, max_key, local_last_start) in zip(offsets, boundaries):
        first_start = last_start if min_key == last_key else offset
        last_key = max_key
        last_start = offset + local_last_start if local_last_start else first_start
        yield first_start


def _rank_within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition id as ``range``, plus partition-local ``place`` and ``_CLASS_STARTS``."""
    n_rows = 0
    last_classes = dict.fromkeys(_CLASS_STARTS, (None, 0))
    for batch in batches:
        indices = np.arange(n_rows, n_rows := n_rows + len(batch))
        rank_columns = {
            "range": np.full(len(batch), TaskContext.get().partitionId()),
            "place": indices,
        }
        for name, key in _CLASS_STARTS.items():
            columns, (last_key, last_start) = [
                batch[field].to_numpy() for field in key
            ], last_classes[name]
            is_class_start = changes(*columns)
            is_class_start[0] = [column[0] for column in columns] != last_key
            rank_columns[name] = np.maximum.accumulate(
                np.where(is_class_start, indices, last_start)
            )
            last_classes[name] = [column[-1] for column in columns], rank_columns[name][
                -1
            ]
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | rank_columns
        )


def _compute_lcp_bounds(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's predecessor (``before``) and LCP bounds (``at_least``, ``at_most``)."""
    previous = suffixes.select(
        (col("place") + 1).alias("place"),
        struct(*SUFFIX_KEY).alias("before"),
        col("room").alias("room_before"),
        col("names").alias("names_before"),
    )
    rank_matches = zip_with(
        "names", "names_before", lambda rank, previous_rank: rank == previous_rank
    )
    first_difference = coalesce(array_position(rank_matches, False), lit(1)).cast("int")
    pairs = suffixes.join(previous, "place", "left").withColumn(
        "level", first_difference - 1
    )
    are_equal = col("level") < 0
    differing_width = expr("shiftleft(1, level)")
    lower_bound = shiftright(differing_width, 1)
    upper_bound = least(differing_width - 1, "room", "room_before")
    with_bounds = pairs.select(
        *SUFFIX_KEY,
        "place",
        "before",
        col("names")[0].alias("head"),
        when(are_equal, col("room")).otherwise(lower_bound).alias("at_least"),
        when(are_equal, col("room")).otherwise(upper_bound).alias("at_most"),
    )
    shifted_predecessor = col("before").withField("pos", col("before.pos") + 1)
    expected_predecessor = lag(when(col("at_least") > 1, shifted_predecessor)).over(
        _text_order_window()
    )
    return with_bounds.withColumn(
        "continues", coalesce(expected_predecessor == col("before"), lit(False))
    )


def _previous_factor_lengths(sorted_suffixes: pa.Table) -> np.ndarray:
    """Merge LCP intervals bottom-up. Each merge assigns the shared prefix length to the later of
    the two intervals' earliest suffixes."""
    positions = list(zip(*[sorted_suffixes[name].to_pylist() for name in SUFFIX_KEY]))
    lengths = np.zeros(len(positions), np.int32)
    stack: list[tuple[int, int]] = []
    for earliest, depth in enumerate([*sorted_suffixes["lcp"].to_pylist()[1:], 0]):
        while stack and stack[-1][0] >= depth:
            shared_length, other = stack.pop()
            earliest, later = sorted((earliest, other), key=positions.__getitem__)
            lengths[later] = shared_length
        stack.append((depth, earliest))
    return lengths


def _resolve_block(block: pa.Table) -> pa.Table:
    """Compute previous-factor lengths within a block. Rows that may have a longer match outside it
    keep a non-null ``lcp``, recomputed against the previous such row."""
    block = block.sort_by("place")
    lengths = _previous_factor_lengths(block)
    lcps = block["lcp"].to_numpy()
    lcp_to_start = np.minimum.accumulate(lcps)
    lcp_to_end = np.minimum.accumulate(
        np.append(lcps[1:], np.iinfo(np.int32).max)[::-1]
    )[::-1]
    is_unresolved = np.maximum(lcp_to_start, lcp_to_end) > lengths
    next_pass_lcps = np.zeros(len(lcps), np.int32)
    next_pass_lcps[is_unresolved] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    key_columns = {name: block[name] for name in (*SUFFIX_KEY, "place")}
    return pa.table(
        key_columns
        | {"length": lengths, "lcp": pa.array(next_pass_lcps, mask=~is_unresolved)}
    )
