"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

The 64 bits are split into blocks. Two fingerprints within Hamming distance ``d`` differ in at most
``d`` blocks, so they share a join key made of some combination of the remaining blocks (Manku et
al., "Detecting Near-Duplicates for Web Crawling", 2007). Each candidate pair is then verified.

Fingerprints are deduplicated before the join. Oversized buckets are split on additional blocks in
the same way until none remain, and buckets are compared in small tiles. Each task emits only enough
edges to preserve the connectivity of the pairs it found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    iter_star_batches,
)
from tallyhouse.llm.corpus import DOC_KEY, doc_key, text_or_empty, join_doc_results
from tallyhouse.llm.ragged import (
    Ragged,
    byte_classes,
    find_runs,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_WORD_BYTE_CLASSES = byte_classes(rb"[^\x20\x09-\x0D]")
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEY = ["level", "mask", "blocks"]
_TILE_SIZE = 1024
_MOST_TILES_PER_BUCKET = 16
# The block count grows until the expected bucket size for unrelated fingerprints is at most this.
_TARGET_BUCKET_SIZE = 256
_MAX_BLOCKS_PER_KEY = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, a signed 64-bit ``fingerprint`` and ``component_id`` for each row.

    Documents within ``max_distance`` bits are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. Words are split on ASCII whitespace, with
    A-Z lowercased. A text with fewer than ``shingle_words`` words forms one shingle. A fingerprint
    bit is 1 if it is set in more than half of the shingle hashes, so ties give 0.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows get the
    same result. Texts are not truncated, null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    component_ids = materialize(
        components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(components, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, choosing the smallest ``DOC_KEY``."""
    components = _assign_components(docs, shingle_words, max_distance)
    first_keys = (
        components.groupBy("root")
        .agg(F.min(struct(*DOC_KEY)).alias("key"))
        .select("key.*")
    )
    representatives = join_doc_results(docs, materialize(first_keys), "left_semi")
    return representatives.dropDuplicates(DOC_KEY).select("doc.*")


def compute_fingerprints(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from the XXH64 hashes of its space-joined shingles."""
    word_starts, ends = find_runs(texts, _WORD_BYTE_CLASSES)
    word_offsets = lengths_to_offsets(ends - word_starts.values)
    word_bytes = texts.values[_WORD_BYTE_CLASSES.take(texts.values).view(bool)]
    normalized = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower()
    word_offsets += np.arange(len(word_offsets))

    widths = np.minimum(word_starts.lengths, shingle_words)
    shingle_counts = np.where(widths > 0, word_starts.lengths - widths + 1, 0)
    first_words = concat_ranges(word_starts.offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1

    bit_counts = np.zeros((len(texts), 64), np.int32)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        hashes_by_text = Ragged(
            hashes,
            np.clip(lengths_to_offsets(shingle_counts) - batch_start, 0, len(hashes)),
        )
        bit_counts += hashes_by_text.sums(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), np.int32
        )
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8")


def choose_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more masks with more bits each. This does not affect which pairs are found.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError(
            f"the distance must be between 0 and 16 bits, not {max_distance}"
        )
    for blocks_per_key in range(1, _MAX_BLOCKS_PER_KEY + 1):
        n_blocks = max_distance + blocks_per_key
        if n_fingerprints <= _TARGET_BUCKET_SIZE << (64 // n_blocks * blocks_per_key):
            break
    return _build_masks(range(64), n_blocks, blocks_per_key)


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges that transitively connect all fingerprint pairs within ``max_distance`` bits."""
    tiles = _build_bucket_tiles(distinct_fingerprints, max_distance)
    low_tile = explode(sequence(lit(0), "tile"))
    high_tile = explode(sequence("tile", col("tiles") - 1))
    join_keys = [*_BUCKET_KEY, "low", "high"]
    left = tiles.select(*_BUCKET_KEY, "tile", high_tile, "members").toDF(
        *join_keys, "left"
    )
    right = tiles.select(*_BUCKET_KEY, low_tile, "tile", "members").toDF(
        *join_keys, "right"
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_star_batches(
            edges
            for batch in batches
            for edges in _find_close_pairs(batch, max_distance)
        )

    return materialize(
        left.join(right, join_keys)
        .select("left", "right")
        .mapInArrow(verify_pairs, STAR_EDGE_SCHEMA)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``root`` (its component's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        batches = Ragged.of_texts(texts).slices()
        return pa.array(
            np.concatenate(
                [compute_fingerprints(batch, shingle_words) for batch in batches]
            )
        )

    fingerprint = simhash_udf(text_or_empty()).alias("fingerprint")
    fingerprinted = materialize(docs.select("doc_id", *doc_key(), fingerprint))
    edges = find_near_duplicate_edges(
        materialize(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(fingerprinted, components, ["fingerprint"])
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _build_masks(bits: Sequence[int], n_blocks: int, blocks_per_key: int) -> list[int]:
    """Assign bits to blocks round-robin and return a signed mask for each block combination."""
    blocks = [
        sum(1 << bit for bit in bits[block_index::n_blocks])
        for block_index in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _explode_to_buckets(entries: DataFrame, masks: list[int]) -> DataFrame:
    """Emit one row per entry and mask, ORing it into ``mask``; ``blocks`` holds the masked bits."""
    extra_mask = explode(array(*[lit(mask).cast("bigint") for mask in masks]))
    masked = entries.withColumn("more", extra_mask).selectExpr(
        "fingerprint", "mask | more AS mask"
    )
    return masked.withColumn("blocks", expr("fingerprint & mask"))


def _build_bucket_tiles(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Split each bucket into small tiles, collecting each tile's fingerprints in ``members``."""
    masks = choose_block_masks(distinct_fingerprints.count(), max_distance)
    entries = _explode_to_buckets(
        distinct_fingerprints.withColumn("mask", lit(0)), masks
    )
    levels = []
    tile = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    members = collect_list("fingerprint").alias("members")
    is_oversized = col("tiles") > _MOST_TILES_PER_BUCKET
    while True:
        entries = entries.withColumn("level", lit(len(levels)))
        tile_counts = entries.groupBy(*_BUCKET_KEY).agg(
            ceil(count("*") / _TILE_SIZE).alias("tiles")
        )
        multi_tile_buckets = materialize(tile_counts.filter("tiles > 1"))
        with_tile_counts = lookup_join(entries, multi_tile_buckets, _BUCKET_KEY).fillna(
            1, ["tiles"]
        )
        levels.append(
            with_tile_counts.filter(~is_oversized)
            .groupBy(*_BUCKET_KEY, "tiles", tile)
            .agg(members)
        )
        if multi_tile_buckets.filter(is_oversized).isEmpty():
            break
        split_masks = _build_masks(
            Random(len(levels)).sample(range(64), 64), max_distance + 1, 1
        )
        entries = materialize(
            _explode_to_buckets(
                with_tile_counts.filter(is_oversized), split_masks
            ).distinct()
        )
    return materialize(
        reduce(DataFrame.union, levels).filter("tiles > 1 OR size(members) > 1")
    )


def _find_close_pairs(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    sides = map(Ragged.of_lists, tile_pairs.columns)
    for left, right in zip(
        *[np.split(side.values, side.offsets[1:-1]) for side in sides]
    ):
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
        if len(rows):
            yield np.stack([left[rows], right[columns]])
