"""Batches of texts as flat numpy arrays, so that tasks work on bytes without a Python loop."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Small enough for the eight-byte arrays derived from a slice to stay near the processor's cache.
SLICE_BYTES = 2**18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_texts(texts: pa.Array) -> Ragged:
        """The UTF-8 bytes of each text; none for a null."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return Ragged(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @staticmethod
    def of_lists(lists: pa.Array) -> Ragged:
        """The numbers of a list column without nulls."""
        return Ragged(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Per row, the sum of ``terms``, which has one entry per value."""
        filled = self.lengths > 0
        totals = np.zeros((len(self), *terms.shape[1:]), dtype)
        totals[filled] = np.add.reduceat(terms, self.offsets[:-1][filled], dtype=dtype)
        return totals

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, first_rows: np.ndarray) -> Ragged:
        """Longer rows, each from one of these rows up to the next."""
        return Ragged(self.values, self.offsets[first_rows])

    def window_starts(self, width: int) -> Ragged:
        """Per row, each place in ``values`` from which ``width`` values lie within the row."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def slices(self, max_values: int = SLICE_BYTES) -> Iterator[Ragged]:
        """The rows in order, so many values at a time. A longer row is a slice by itself."""
        first = 0
        while first < len(self):
            reach = (
                np.searchsorted(self.offsets, self.offsets[first] + max_values, "right")
                - 1
            )
            offsets = self.offsets[first : max(reach, first + 1) + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            first += len(offsets) - 1

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def byte_classes(*patterns: bytes) -> np.ndarray:
    """For each byte, the number from 1 of the first pattern that matches it, or 0."""
    matches = [
        [bool(re.match(p, bytes([byte]))) for byte in range(256)] for p in patterns
    ]
    return np.select(np.array(matches), range(1, len(patterns) + 1)).astype(np.uint8)


def find_runs(texts: Ragged, classes: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """The maximal runs of bytes of one class other than 0: their starts by text, and their ends."""
    kinds = classes.take(texts.values)
    opens = np.append(changes(kinds), True)
    opens[texts.offsets] = True
    edges = np.flatnonzero(opens)
    wanted = np.flatnonzero(kinds[edges[:-1]])
    starts = edges[wanted]
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), edges[wanted + 1]


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ascending spans that do not overlap."""
    edges = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return split_at_offsets(data, edges).take(np.arange(0, 2 * len(starts), 2))


def split_at_offsets(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes between each two successive edges, without a copy."""
    buffers = [
        None,
        pa.py_buffer(edges.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, after which high and low bits are equally good."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


class SpanHasher:
    """64-bit polynomial hashes of any spans of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        terms = np.cumprod(np.full(len(data), _BASE, np.uint64))
        terms *= data + np.uint16(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = np.cumprod(np.full(len(data) + 1, _INVERSE_BASE, np.uint64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )
