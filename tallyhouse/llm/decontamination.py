"""Detect benchmark contamination with a prefix-filtered set join, using DataFrame functions.

Each item is split into *windows* of consecutive words, each represented as a set of positional
shingles. A document span that contains ``needed`` of a window's ``n`` shingles must contain one of
any ``n - needed + 1`` of them, so only that *prefix* is joined, chosen from the shingles that are
rarest in the corpus (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). Each match determines a candidate window position. Candidates are pruned by
length and position filters, then verified against the actual words.

Full texts are only scanned; just the few context words around each prefix shingle are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    DOC_KEY,
    doc_key,
    select_with_barrier,
    text_or_empty,
    join_doc_results,
)
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.scratch import materialize

WINDOW_WORDS = 10

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Java regex uses a lookup table for listed characters; ranges are tested in turn and far slower.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{ord(separator):02X}" for separator in _SEPARATORS)
)
_SHINGLE_WORDS = 3
# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
_FILTER_SLOTS = 2**21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``hit_words`` holds the sorted, zero-based positions of words covered by any matching window.
    ``item_ids`` holds the distinct ids of the matching items as sorted strings. A window matches
    when at least ``min_containment`` of its shingles align; 1 requires a word-for-word match.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window_words`` forms a single window. Null and empty texts have no words and never
    match. Items with null ids contribute to ``hit_words`` but not ``item_ids``. Duplicate rows in
    either table do not affect matches. Shingle frequency ties are broken by position. Text is never
    truncated, null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    windows = _build_item_windows(benchmark, window_words)
    hits = materialize(
        _find_window_occurrences(docs, windows, window_words, min_containment)
    )
    word_position = explode(sequence("start", col("start") + col("size") - 1)).alias(
        "word"
    )
    hit_words = hits.select(*DOC_KEY, word_position)
    hit_items = many_to_many_join(
        hits.select(*DOC_KEY, "window").distinct(), windows, ["window"]
    )
    hits_by_doc = (
        hit_words.unionByName(
            hit_items.select(*DOC_KEY, "item_id"), allowMissingColumns=True
        )
        .groupBy(*DOC_KEY)
        .agg(
            collect_set("word").alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select("doc_id", *doc_key(), n_words.alias("n_words"))
    array_cols = [
        sort_array(coalesce(c, array())).alias(c) for c in ("hit_words", "item_ids")
    ]
    return lookup_join(word_counts, materialize(hits_by_doc), DOC_KEY).select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, unchanged."""
    hits = _find_window_occurrences(
        docs,
        _build_item_windows(benchmark, window_words),
        window_words,
        min_containment,
    )
    contaminated_keys = materialize(hits.select(*DOC_KEY).distinct())
    return join_doc_results(docs, contaminated_keys, "left_anti").select("doc.*")


def _split_words() -> Column:
    """Split text into words; one pass lowercases A-Z and replaces separators, avoiding a regex."""
    normalized_text = translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized_text, " "), "").alias("words")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with windows as space-separated words."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = select_with_barrier(
        benchmark, col("item_id").cast("string").alias("item_id"), _split_words()
    )
    n_windows = greatest(size("words") - window_words + 1, lit(1))
    window_start = explode(sequence(lit(1), n_windows))
    window = array_join(F.slice("words", "first", window_words), " ").alias("window")
    exploded_items = items.filter(size("words") > 0).withColumn("first", window_start)
    return materialize(exploded_items.select("item_id", window).distinct())


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return each match's ``DOC_KEY``, ``window``, and ``start`` and ``size`` in words."""
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"containment is a share above 0 and up to 1, not {min_containment}"
        )
    window_shingles = materialize(_window_shingles(windows, min_containment))
    widths = [
        width for (width,) in window_shingles.select("width").distinct().collect()
    ]
    doc_shingles = _document_shingles(docs, sorted(widths) or [_SHINGLE_WORDS])
    prefixes = materialize(
        _select_prefix_shingles(
            window_shingles, _apply_bloom_filter(doc_shingles, window_shingles)
        )
    )

    context_start = greatest(col("position") - window_words + 1, lit(0))
    context_words = F.slice(
        "words", context_start + 1, col("position") - context_start + window_words
    )
    prefix_hits = _apply_bloom_filter(doc_shingles, prefixes).select(
        *DOC_KEY,
        "shingle",
        "position",
        size("words").alias("n_words"),
        context_start.alias("near_start"),
        context_words.alias("near"),
    )
    candidates = (
        many_to_many_join(materialize(prefix_hits), prefixes, ["shingle"])
        .withColumn("start", col("position") - col("offset"))
        .filter(col("size") <= col("n_words"))
        .filter(col("start").between(0, col("n_words") - col("size")))
    )
    verified = candidates.filter(_count_aligned_shingles() >= col("needed"))
    return verified.select(*DOC_KEY, "window", "start", "size")


def _shingle_hash(position_col: str, width: Column) -> Column:
    """Hash ``width`` consecutive elements of ``words``, starting at ``position_col``."""
    words = [
        when(width > n, get("words", col(position_col) + n))
        for n in range(_SHINGLE_WORDS)
    ]
    return xxhash64(width, *words)


def _window_shingles(windows: DataFrame, min_containment: float) -> DataFrame:
    n_shingles = col("size") - col("width") + 1
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("size", size("words"))
        .withColumn("width", least("size", lit(_SHINGLE_WORDS)))
        .withColumn("needed", ceil(F.round(n_shingles * min_containment, 9)))
        .withColumn("prefix_size", n_shingles - col("needed") + 1)
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn("shingle", _shingle_hash("offset", col("width")))
        .drop("words")
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    return (
        select_with_barrier(docs, *doc_key(), _split_words())
        .filter(size("words") > 0)
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(sequence(lit(0), size("words") - 1)))
        .withColumn("shingle", _shingle_hash("position", col("width")))
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, then drop those absent from the corpus."""
    frequencies = materialize(
        doc_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    )
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        lookup_join(window_shingles, frequencies, ["shingle"])
        .withColumn("rarity", row_number().over(by_rarity))
        .filter("rarity <= prefix_size AND frequency > 0")
        .select("shingle", "window", "offset", "size", "width", "needed")
    )


def _apply_bloom_filter(
    doc_shingles: DataFrame, target_shingles: DataFrame
) -> DataFrame:
    """Filter to ``target_shingles`` with a broadcast Bloom filter table; allows false positives."""
    slot = pmod("shingle", lit(_FILTER_SLOTS))
    bits = expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {n} & 63))" for n in (40, 48, 56))
    )
    masks = target_shingles.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("mask"))
    might_contain = (slot == col("slot")) & (col("mask").bitwiseAND(bits) == bits)
    return doc_shingles.join(broadcast(masks), might_contain, "left_semi")


def _count_aligned_shingles() -> Column:
    """Count the shingles of ``window`` that match the document when aligned at ``start``."""
    doc_words = F.slice("near", col("start") - col("near_start") + 1, "size")
    item_words = split("window", " ")
    shingle_starts = sequence(lit(1), col("size") - col("width") + 1)
    matches = F.filter(
        shingle_starts,
        lambda pos: F.slice(doc_words, pos, "width")
        == F.slice(item_words, pos, "width"),
    )
    return size(matches)
