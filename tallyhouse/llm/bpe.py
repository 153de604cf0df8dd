"""Vectorized byte-level BPE that merges all pre-tokens in a batch together.

Pre-tokens are stored in a single ragged array of symbols. In each iteration, every pre-token merges
all occurrences of its lowest-ranked pair. Pre-tokens with no mergeable pair become inactive.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm.ragged import Ragged, changes, lengths_to_offsets

_BYTE_VALUES = 256


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules in rank order. Symbols are token ids; ``stop`` is a sentinel above all ids.

    Pre-tokens are represented by their byte-level characters. ``first_symbols`` maps characters to
    initial symbols, with one row for non-final characters and one for the final character.
    """

    first_symbols: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    stop: int

    @staticmethod
    def of(tokenizer_json: str) -> MergeRules | None:
        """Parse ``tokenizers`` JSON; return None unless it is deterministic BPE over all bytes."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        unsupported_options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or "ByteLevel" not in str(spec["pre_tokenizer"])
        ):
            return None
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        chars = [
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        ]
        if len(chars) < _BYTE_VALUES:
            return None
        first_symbols = np.zeros((2, ord(max(chars)) + 1), np.int64)
        for char in chars:
            first_symbols[:, ord(char)] = vocab[char], vocab[char + suffix]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        merged_ids = np.array([vocab[left + right] for left, right in rules], np.int64)
        return MergeRules(first_symbols, pairs, merged_ids, max(vocab.values()) + 1)

    def apply(self, pretokens: Ragged) -> Ragged:
        """Merge until no rule applies and return the token ids for each pre-token."""
        is_last = np.zeros(len(pretokens.values) + 1, np.uint8)
        is_last[pretokens.offsets] = 1
        # Terminate each row with a stop symbol so that pairs never cross row boundaries.
        symbols = self.first_symbols[is_last[1:], pretokens.values]
        symbols = np.insert(symbols, pretokens.offsets[1:], self.stop)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        output = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        counts = pretokens.lengths
        active_rows = np.arange(len(pretokens))
        while len(active_rows):
            sizes = counts[active_rows] + 1
            starts = lengths_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < len(self.pairs)
            keep_mask = np.repeat(is_active, sizes)
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )
            output[positions[merge_idx]] = symbols[merge_idx] = self.results[
                ranks[merge_idx]
            ]
            (
                output[positions[merge_idx + 1]],
                keep_mask[merge_idx + 1],
                ranks[merge_idx],
            ) = (self.stop, False, -1)
            counts[active_rows] -= np.diff(
                np.searchsorted(merge_idx, starts), append=len(merge_idx)
            )

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            positions = positions[keep_idx]
            active_rows = active_rows[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[stale_idx - 1] = self._ranks(
                symbols[stale_idx - 1], symbols[stale_idx]
            )
        return Ragged(
            output[output != self.stop].astype(np.uint32), lengths_to_offsets(counts)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(self.pairs)`` if it has no rule."""
        ranks = self.pairs.get_indexer(left << 32 | right).astype(np.int32)
        return np.where(ranks < 0, len(self.pairs), ranks)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, leftmost first (``aa`` in ``aaaa``)."""
    is_run_start = changes(positions - np.arange(len(positions)))
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]
