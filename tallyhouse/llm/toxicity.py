"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation confirms some texts as toxic and leaves the rest unlabelled. A fraction ``prior`` of the
unlabelled texts is toxic, so the risk on clean texts is estimated as the risk on unlabelled texts
minus ``prior`` times the risk on toxic ones. A flexible model can overfit and drive this estimate
below zero, in which case training switches to gradient ascent on it (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is a logistic classifier over text length and counts of selected features (``cues``):
hashed words and word prefixes that are far more frequent in toxic texts than in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, greatest, lit, log

from tallyhouse.llm.corpus import sample_by_hash, text_or_empty
from tallyhouse.llm.ragged import Ragged, SpanHasher, byte_classes, changes, find_runs
from tallyhouse.llm.trees import sigmoid
from tallyhouse.scratch import materialize

# Maps margins to the loss for the negative (clean) label and its derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_FEATURE_BITS = 22
_STEM_BYTES = (4, 5, 6, 7, 8)
_LETTER_BYTE_CLASSES = byte_classes(rb"[0-9a-z\x80-\xff]")
# Minimum G statistic (twice the log-likelihood ratio): a one-sided p-value of about 1/80.
_MIN_EVIDENCE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``) and ``weights`` for them, text length and the intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_design_matrix(_encode(texts, self.cues), len(self.cues)).times(
                self.weights
            )
        )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_features: int = 8192,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on confirmed ``toxic`` documents and a corpus whose toxic fraction is ``prior``.

    Feature selection uses all rows of both tables. The weights are fitted on at most
    ``max_examples`` rows of each, sampled by hash. If either table is empty, the returned model
    scores every text as 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share between 0 and 1, not {prior}")
    toxic = materialize(toxic.select("doc_id", "text"))
    vocab = _select_features(toxic, unlabelled, max_features)
    x_positive, x_unlabelled = (
        _sample_design_matrix(docs, vocab, max_examples) for docs in (toxic, unlabelled)
    )
    if not (x_positive.shape[0] and x_unlabelled.shape[0]):
        return ToxicityModel(np.zeros(0, np.int64), np.array([0, -np.inf]))
    return ToxicityModel(vocab, minimize_pu_risk(x_positive, x_unlabelled, prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for every row.

    The score depends only on the text, so identical texts and duplicate rows get the same score.
    Null or empty texts are scored as having no matching features. Long texts are not truncated,
    null ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored = docs.select("doc_id", score_texts(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with ``values`` at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def weighted_mean(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the mean of the rows after multiplying each by its weight."""
        sums = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )
        return sums / self.shape[0]


def minimize_pu_risk(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    steps: int = 300,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Fit ``ToxicityModel`` weights by minimising the non-negative PU risk with full-batch Adam.

    Training warms up on the convex logistic loss, then switches to the bounded sigmoid loss so that
    unlabelled toxic texts cannot dominate. Word and prefix weights are constrained to be
    non-negative. ``l2_penalty`` applies to all weights except the intercept and is scaled down by
    the number of positives.
    """
    weights, moment1, moment2 = np.zeros((3, positives.shape[1]))
    shrinkage = np.append(
        np.full(len(weights) - 1, l2_penalty * prior / positives.shape[0]), 0
    )
    for step in range(1, steps + 1):
        loss = _logistic_loss if 3 * step < steps else _sigmoid_loss
        gradient = (
            pu_gradient(positives, unlabelled, prior, weights, loss)
            + shrinkage * weights
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights -= learning_rate * (1 - step / steps) * direction
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights


def pu_gradient(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    weights: np.ndarray,
    loss: Loss,
) -> np.ndarray:
    """Return the PU risk gradient, or the negated clean-risk gradient if that risk is negative."""
    margins = positives.times(weights)
    unlabelled_loss, unlabelled_grad = loss(unlabelled.times(weights))
    positive_loss, positive_grad = loss(margins)
    clean_grad = unlabelled.weighted_mean(
        unlabelled_grad
    ) - prior * positives.weighted_mean(positive_grad)
    if unlabelled_loss.mean() - prior * positive_loss.mean() < 0:
        return -clean_grad
    return clean_grad - prior * positives.weighted_mean(loss(-margins)[1])


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice, yield the word count per text and the row index and hash of each feature."""
    for part in Ragged.of_texts(pc.utf8_lower(texts)).slices():
        words, ends = find_runs(part, _LETTER_BYTE_CLASSES)
        hasher = SpanHasher(part.values)
        starts = words.values
        word_rows = words.owners
        rows = [word_rows]
        hashes = [~hasher(starts, ends)]
        for prefix_len in _STEM_BYTES:
            is_longer = ends - starts > prefix_len
            starts = starts[is_longer]
            ends = ends[is_longer]
            word_rows = word_rows[is_longer]
            rows.append(word_rows)
            hashes.append(hasher(starts, starts + prefix_len))
        features = np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)
        yield words.lengths, np.concatenate(rows), features.view(np.int64)


def _document_frequencies(docs: DataFrame, count_col: str) -> DataFrame:
    """Count the documents that contain each feature, per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_FEATURE_BITS, np.int64)
        for batch in batches:
            for _, rows, features in _extract_features(batch.column(0)):
                pairs = np.sort(rows << _FEATURE_BITS | features)
                np.add.at(counts, pairs[changes(pairs)] % len(counts), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen, count_col: counts[seen]})

    return docs.select(text_or_empty()).mapInArrow(
        count_partition, f"feature bigint, {count_col} bigint"
    )


def _select_features(toxic: DataFrame, unlabelled: DataFrame, limit: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts, using a G-test."""
    frequencies = _document_frequencies(toxic, "toxic").unionByName(
        _document_frequencies(unlabelled, "usual"), allowMissingColumns=True
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("toxic", "usual")]
    counts = materialize(frequencies.groupBy("feature").agg(*sums))
    totals = counts.agg(*sums).first()
    observed = col("toxic")
    expected = greatest("usual", "toxic") * (
        max(totals.toxic, 1) / max(totals.usual, 1)
    )
    g_statistic = 2 * (observed * log(observed / expected) - (observed - expected))
    significant = counts.filter((observed > expected) & (g_statistic >= _MIN_EVIDENCE))
    top_features = significant.orderBy(g_statistic.desc(), "feature").take(limit)
    return np.sort(np.array([row.feature for row in top_features], np.int64))


def _encode(texts: pa.Array, vocab: np.ndarray) -> pa.Array:
    """Encode each text as its word count followed by the ``vocab`` index of each feature match."""
    index = np.full(2**_FEATURE_BITS, -1, np.int32)
    index[vocab] = np.arange(len(vocab))
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for n_words, rows, features in _extract_features(texts):
        columns = index[features]
        pairs = np.sort((rows << 32 | columns)[columns >= 0])
        offsets = np.searchsorted(pairs, np.arange(len(n_words) + 1) << 32)
        values = np.insert(pairs.astype(np.int32), offsets[:-1], n_words)
        encoded.append(Ragged(values, offsets + np.arange(len(offsets))).to_lists())
    return pa.concat_arrays(encoded)


def _build_design_matrix(encoded: pa.Array, vocab_size: int) -> SparseRows:
    """Build the design matrix: log-scaled feature counts, log length and an intercept column."""
    lists = Ragged.of_lists(encoded)
    list_starts = lists.offsets[:-1]
    all_rows = np.arange(len(lists))
    rows = np.delete(lists.owners, list_starts)
    columns = np.delete(lists.values, list_starts)
    run_starts = np.flatnonzero(changes(rows, columns))
    counts = np.diff(run_starts, append=len(rows))
    lengths = lists.values[list_starts]
    return SparseRows(
        np.concatenate([rows[run_starts], all_rows, all_rows]),
        np.concatenate(
            [
                columns[run_starts],
                np.repeat([vocab_size, vocab_size + 1], len(all_rows)),
            ]
        ),
        np.concatenate(
            [np.log2(1 + counts), np.log1p(lengths / 100), np.ones(len(all_rows))]
        ),
        (len(all_rows), vocab_size + 2),
    )


def _sample_design_matrix(docs: DataFrame, vocab: np.ndarray, limit: int) -> SparseRows:
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, vocab)

    sampled_docs = sample_by_hash(
        docs.select("doc_id", text_or_empty().alias("text")), limit
    )
    encoded = sampled_docs.select("draw", encode("text").alias("encoded"))
    sample = encoded.orderBy("draw").limit(limit).toArrow()
    return _build_design_matrix(sample["encoded"].combine_chunks(), len(vocab))


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), sigmoid(margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = sigmoid(margins)
    return loss, loss * (1 - loss)
