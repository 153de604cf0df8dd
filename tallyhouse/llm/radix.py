"""Find repeated byte windows in NumPy, using anchor hashes for partitioning and a radix sort."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.ragged import SLICE_BYTES, Ragged, SpanHasher, changes

_DIGIT_BYTES = 8
# Repetitive text can keep the same anchor indefinitely, so split its chunks at multiples of this.
_PIECE_WINDOWS = 1024
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class AnchoredChunks(NamedTuple):
    """Chunks of ``size`` bytes, at offset ``start`` in text ``row``, whose windows share an anchor.

    ``sightings`` counts the anchor's occurrences in the chunk: one, unless the text is repetitive.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def iter_anchored_chunks(
    texts: Ragged, window_size: int, ngram_size: int
) -> Iterator[AnchoredChunks]:
    """Yield chunks that together contain each window of the texts exactly once.

    A window's *anchor* (minimizer) is the minimum hash of its ``ngram_size``-byte substrings. It
    depends only on the window's bytes, so identical windows share an anchor, as do most adjacent
    windows.
    """
    row_offset = 0
    for batch in texts.slices(SLICE_BYTES):
        for byte_offset in range(0, len(batch.values) - window_size + 1, SLICE_BYTES):
            data = batch.values[
                byte_offset : byte_offset + SLICE_BYTES + window_size - 1
            ]
            chunks = _build_chunks(
                Ragged(data, np.clip(batch.offsets - byte_offset, 0, len(data))),
                window_size,
                ngram_size,
            )
            yield chunks._replace(
                row=chunks.row + row_offset, start=chunks.start + byte_offset
            )
        row_offset += len(batch)


def flag_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Flag each suffix that shares its first ``depth`` bytes with another suffix in its group.

    ``groups`` must ascend from 0. Uses a most-significant-digit radix sort limited to ``depth``
    bytes: each pass sorts every group by the next eight bytes and splits it where they differ.
    Singleton groups are dropped after each pass, so the remaining groups are the repeated windows.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digit_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    suffixes = np.arange(len(starts))
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = np.uint64(8 * max(byte_offset + _DIGIT_BYTES - depth, 0))
        digits = digit_view[starts[suffixes] + byte_offset] >> excess_bits
        needs_sort = np.zeros(len(starts), bool)
        needs_sort[groups[changes(digits) & ~changes(groups)]] = True
        unsorted = np.flatnonzero(needs_sort[groups])
        order = unsorted[np.lexsort((digits[unsorted], groups[unsorted]))]
        suffixes[unsorted], digits[unsorted] = suffixes[order], digits[order]
        is_group_start = changes(groups, digits)
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_duplicate]
        groups = np.cumsum(is_group_start[has_duplicate]) - 1
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[suffixes] = True
    return is_repeated


def _build_chunks(texts: Ragged, window_size: int, ngram_size: int) -> AnchoredChunks:
    hashes = SpanHasher(texts.values)(slice(None, -ngram_size), slice(ngram_size, None))
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(indexed_hashes, window_size - ngram_size + 1)

    has_windows = texts.lengths >= window_size
    start_limits = texts.offsets[1:] - window_size + 1
    is_boundary = np.append(changes(minimizers), True)
    is_boundary[texts.offsets[:-1][has_windows]] = is_boundary[
        start_limits[has_windows]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
    rows = rows[valid_runs]
    run_starts = boundaries[valid_runs]
    window_counts = np.diff(boundaries)[valid_runs]

    anchors = hashes[minimizers[run_starts] & _LOW_32_BITS_MASK].view(np.int64)
    starts = run_starts - texts.offsets[rows]
    first_runs = np.flatnonzero(changes(rows, anchors, starts // _PIECE_WINDOWS))
    chunk_runs = Ragged(window_counts, np.append(first_runs, len(window_counts)))
    sizes = chunk_runs.sums(window_counts) + window_size - 1
    return AnchoredChunks(
        rows[first_runs],
        starts[first_runs],
        sizes,
        anchors[first_runs],
        chunk_runs.lengths,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
