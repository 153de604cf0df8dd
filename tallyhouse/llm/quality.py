"""Quality filtering based on heuristic rules and n-gram similarity to trusted texts.

Token unigrams and bigrams are hashed into buckets, and two multinomials are fitted over them: one
for the trusted texts and one for the whole raw corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A text's score is its mean log-likelihood ratio per
n-gram. Texts similar to the trusted set score near zero or above, while content found only in the
raw corpus scores far below zero. Scores are compared with a single threshold; nothing is resampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.ragged import (
    Ragged,
    SpanHasher,
    byte_classes,
    find_runs,
    mix_hashes,
    substrings,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
# About log(0.5): per n-gram, half as likely under the trusted model as under the raw corpus model.
MIN_SCORE = -0.7

_WORD_BYTE_CLASSES = byte_classes(rb"[^\x20\x09-\x0D]")
_LINE_BYTE_CLASSES = byte_classes(rb"[^\n]")
_SYMBOL_BYTE_CLASSES = byte_classes(rb"[#*$%&|<>]")
_FIRST_BYTES_OF_WORD_CHARS = byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]")
_TOKEN_BYTE_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")

_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
)


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = 2**18,
    smoothing: float = 2.0,
) -> np.ndarray:
    """Return each bucket's log ratio of relative frequency in ``trusted_docs`` to ``raw_docs``.

    All rows of both inputs are counted. Raw counts are scaled to the trusted total before
    ``smoothing`` is added to each bucket, so the uniform prior has the same weight in both
    multinomials. N-grams too rare to be expected in the trusted texts are therefore neutral, and
    with no trusted texts every log ratio is 0. Inputs are not deduplicated, so a heavily duplicated
    text with no trusted copy gets a low score.
    """
    trusted_counts = _bucket_counts(trusted_docs, n_buckets)
    raw_counts = _bucket_counts(raw_docs, n_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def judge_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, quality metrics and the filter verdict for every row.

    - ``n_words``: number of words, split on ASCII whitespace
    - ``word_chars``: number of code points in those words
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text
    - ``n_repeat_words``: words covered by a five-word window that occurs at least twice in the text
    - ``base_failed``: fewer than ten words, or more than 20% of them repeated
    - ``kept``: not ``base_failed``, and ``score`` is at least ``min_score`` (inclusive)

    Null or empty texts get 0 for all metrics and the score, and fail the length check. Duplicate
    rows are evaluated individually. Long texts are not truncated, null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _verdict_column(log_ratios, min_score).alias("v")
    ).select("doc_id", "v.*")


def keep_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as ``kept``, unchanged."""
    return docs.filter(_verdict_column(log_ratios, min_score)["kept"])


def _verdict_column(log_ratios: np.ndarray, min_score: float) -> Column:
    def evaluate_chunk(texts: Ragged) -> pa.Array:
        metrics = _compute_text_metrics(texts)
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        score = _score_texts(texts, log_ratios)
        metrics |= {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(metrics).to_struct_array()

    @arrow_udf(_VERDICT_SCHEMA)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [evaluate_chunk(chunk) for chunk in Ragged.of_texts(texts).slices()]
        )

    return evaluate_batch(text_or_empty())


def _hash_ngrams(texts: Ragged, n_buckets: int) -> list[Ragged]:
    """Hash each text's token unigrams and bigrams to bucket indices. Hashing is case-sensitive."""
    token_starts, token_ends = find_runs(texts, _TOKEN_BYTE_CLASSES)
    token_hashes = SpanHasher(texts.values)(token_starts.values, token_ends)
    bigram_starts = token_starts.window_starts(2)
    bigram_hashes = mix_hashes(
        mix_hashes(token_hashes[bigram_starts.values])
        + token_hashes[bigram_starts.values + 1]
    )
    return [
        Ragged((hashes % np.uint64(n_buckets)).view(np.int64), starts.offsets)
        for hashes, starts in (
            (token_hashes, token_starts),
            (bigram_hashes, bigram_starts),
        )
    ]


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in Ragged.of_texts(batch.column(0)).slices():
                for ngrams in _hash_ngrams(chunk, n_buckets):
                    np.add.at(counts, ngrams.values, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_ngrams, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _score_texts(texts: Ragged, log_ratios: np.ndarray) -> np.ndarray:
    ngrams_by_order = _hash_ngrams(texts, len(log_ratios))
    log_ratio_sums = sum(
        ngrams.sums(log_ratios[ngrams.values], np.float64) for ngrams in ngrams_by_order
    )
    return log_ratio_sums / np.maximum(
        sum(ngrams.lengths for ngrams in ngrams_by_order), 1
    )


def _compute_text_metrics(texts: Ragged) -> dict[str, np.ndarray]:
    word_starts, word_ends = find_runs(texts, _WORD_BYTE_CLASSES)
    return {
        "n_words": word_starts.lengths,
        "word_chars": texts.sums(_FIRST_BYTES_OF_WORD_CHARS.take(texts.values)),
        "n_symbols": texts.sums(_SYMBOL_BYTE_CLASSES.take(texts.values)),
        "n_dup_lines": _count_duplicate_lines(texts, word_starts.values),
        "n_repeat_words": _count_repeated_words(
            Ragged(_ids(texts, word_starts.values, word_ends), word_starts.offsets)
        ),
    }


def _ids(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dictionary-encode spans as ids below the span count, one per distinct byte string."""
    return substrings(texts.values, starts, ends).dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(texts: Ragged, word_starts: np.ndarray) -> np.ndarray:
    line_starts, line_ends = find_runs(texts, _LINE_BYTE_CLASSES)
    line_ids = _ids(texts, line_starts.values, line_ends)
    is_duplicate = np.searchsorted(word_starts, line_ends) > np.searchsorted(
        word_starts, line_starts.values
    )
    is_duplicate[
        np.unique(line_starts.owners * len(line_ids) + line_ids, return_index=True)[1]
    ] = False
    return line_starts.sums(is_duplicate)


def _count_repeated_words(word_ids: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by a repeated window.

    Windows are grouped by text, then refined one word at a time, dropping singleton groups.
    """
    windows = word_ids.window_starts(REPEAT_WINDOW_WORDS)
    starts, groups = windows.values, windows.owners
    for offset in range(REPEAT_WINDOW_WORDS):
        group_keys = groups * len(word_ids.values) + word_ids.values[starts + offset]
        _, groups, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    is_covered = np.zeros(len(word_ids.values), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return word_ids.sums(is_covered)
