"""Pack tokenized documents into training sequences of several lengths.

Documents are hash-partitioned into shards of bounded size, which also mixes their sources. Within
each shard (following Yao et al., "Hierarchical Balance Packing", 2025):

1. Each document is assigned to the shortest *tier*, or context size, that fits it. Documents longer
   than every tier are first split into as many full-length sequences as possible.
2. Tiers are packed longest first. Each sequence starts with the longest document in its tier and is
   greedily filled with the longest documents that fit, from that tier and then from shorter ones.
3. If no whole document fits the remaining capacity, one is split to avoid padding.
4. Each tier's sequences are grouped into optimizer steps with equal token counts and similar
   attention cost, which balances the load across devices within a step.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.ragged import Ragged, split_at_offsets, lengths_to_offsets
from tallyhouse.llm.tokenizing import BatchEncoder
from tallyhouse.operators.skew import estimate_salt_buckets

TIERS = (1024, 2048, 4096)
STEP_TOKENS = 2**15

_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset", "tier", "step_id")
_PIECE_SCHEMA = (
    f"doc_id bigint, {', '.join(f'{name} bigint' for name in _PLACEMENT_COLUMNS)}, "
    "doc_tokens bigint, token_bytes binary"
)
# Per-row overhead used when sizing shards, so that empty texts cannot overload a shard.
_ROW_BYTES = 256


class Piece(NamedTuple):
    """A slice of ``length`` tokens from the document at index ``doc``, beginning at ``start``."""

    length: int
    doc: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Return one row per piece; each token, including the final ``end_id``, is in exactly one.

    - ``doc_id``, ``doc_tokens``, and the piece's ``start`` and ``length`` within the document
    - ``sequence_id``, and the piece's ``offset`` in that sequence, contiguous from 0
    - ``tier``, the sequence's context size, and ``step_id``, its batch of ``step_tokens`` tokens
    - ``token_bytes``, the token ids as little-endian unsigned 32-bit integers

    Each shard may have one sequence shorter than its tier and one partial step per tier. Null or
    empty text becomes the single token ``end_id``. Every row is packed, including duplicates. Ties
    are broken by id and text, so input order does not matter. Text is never truncated, null ids are
    preserved, extra columns are ignored, and empty input returns no rows.
    """
    if not tiers or min(tiers) < 1 or step_tokens < max(tiers):
        raise ValueError(
            "tiers must be positive, and a step must hold the longest of them"
        )
    encoder = BatchEncoder(tokenizer_json)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        tokens = encoder.encode(Ragged.of_texts(shard["text"].combine_chunks()), end_id)
        steps = balance_steps(
            pack_sequences(tokens.lengths.tolist(), tiers), step_tokens
        )
        return _build_piece_table(
            shard["doc_id"], tokens, steps, first_id=key[0].as_py() << 32
        )

    sharded = texts.withColumn(
        "shard", _shard_id(texts, math.ceil(total_bytes / shard_bytes))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_bytes`` and attention-mask ``piece_lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_bytes")))
    token_bytes = aggregate(
        "parts.token_bytes", lit(b""), lambda acc, x: concat(acc, x)
    )
    sequences = pieces.groupBy("step_id", "tier", "sequence_id").agg(
        sorted_pieces.alias("parts")
    )
    columns = {"piece_lengths": col("parts.length"), "token_bytes": token_bytes}
    return sequences.withColumns(columns).drop("parts")


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences, grouped by tier."""
    pending = _PendingPieces(tiers)
    max_tier = max(tiers)
    for doc_idx, length in enumerate(lengths):
        for start in range(0, length, max_tier):
            pending.route(Piece(min(max_tier, length - start), doc_idx, start))
    sequences_by_tier = {tier: [] for tier in sorted(tiers, reverse=True)}
    for tier, sequences in sequences_by_tier.items():
        while pending.by_tier[tier]:
            sequences.append(list(pending.fill(tier)))
    return sequences_by_tier


def balance_steps(
    sequences_by_tier: dict[int, list[list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield (tier, sequences) per step, grouped by attention cost (sum of squared piece lengths)."""
    for tier, sequences in sequences_by_tier.items():
        sorted_by_cost = sorted(
            sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        batch_size = step_tokens // tier
        for start in range(0, len(sorted_by_cost), batch_size):
            yield tier, sorted_by_cost[start : start + batch_size]


class _PendingPieces:
    """Pieces not yet assigned to a sequence, grouped by tier and sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self.by_tier: dict[int, list[Piece]] = {tier: [] for tier in sorted(tiers)}

    def route(self, piece: Piece) -> None:
        insort(
            next(pool for tier, pool in self.by_tier.items() if piece.length <= tier),
            piece,
        )

    def fill(self, capacity: int) -> Iterator[Piece]:
        while capacity and any(self.by_tier.values()):
            piece = self._longest_within(capacity) or self._cut_shortest(capacity)
            capacity -= piece.length
            yield piece

    def _longest_within(self, capacity: int) -> Piece | None:
        for pool in reversed(self.by_tier.values()):
            if n_candidates := bisect_left(pool, (capacity + 1,)):
                return pool.pop(n_candidates - 1)
        return None

    def _cut_shortest(self, capacity: int) -> Piece:
        length, doc_idx, start = next(
            pool for pool in self.by_tier.values() if pool
        ).pop(0)
        self.route(Piece(length - capacity, doc_idx, start + capacity))
        return Piece(capacity, doc_idx, start)


def _shard_id(texts: DataFrame, n_shards: int) -> Column:
    """Assign shards by content hash, salted with the input partition id if ``doc_id`` is skewed."""
    salt_cols = (
        [spark_partition_id()]
        if estimate_salt_buckets(texts, xxhash64("doc_id"))
        else []
    )
    return pmod(xxhash64("doc_id", "text", *salt_cols), lit(n_shards))


def _build_piece_table(
    doc_ids: pa.ChunkedArray,
    tokens: Ragged,
    steps: Iterator[tuple[int, list[list[Piece]]]],
    first_id: int,
) -> pa.Table:
    rows, sequence_id = [], first_id
    for step_id, (tier, sequences) in enumerate(steps, first_id):
        for pieces in sequences:
            offset = 0
            for length, doc_idx, start in pieces:
                rows.append(
                    (doc_idx, start, length, sequence_id, offset, tier, step_id)
                )
                offset += length
            sequence_id += 1
    # In document order, the pieces cover the token array contiguously, so no gather is needed.
    doc_indices, *columns = np.array(sorted(rows), np.int64).T
    placements = dict(zip(_PLACEMENT_COLUMNS, columns))
    token_bytes = tokens.values.astype("<u4", copy=False).view(np.uint8)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            **placements,
            "doc_tokens": tokens.lengths[doc_indices],
            "token_bytes": split_at_offsets(
                token_bytes, 4 * lengths_to_offsets(placements["length"])
            ).cast(pa.binary()),
        }
    )
