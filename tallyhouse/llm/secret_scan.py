"""Detect keys, tokens and passwords, using a random forest to filter out false positives.

Every long run of token characters and every assigned value is a candidate. This gives high recall
but low precision, since it also matches long words, identifiers, checksums and placeholders. A
forest trained on manually labelled findings classifies each candidate by its length, character
transitions, dictionary word coverage, document path and neighbouring words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.corpus import sample_by_hash, text_or_empty
from tallyhouse.llm.ragged import Ragged, byte_classes, find_runs, substrings
from tallyhouse.llm.spans import merged, split_around_spans
from tallyhouse.llm.trees import Tree, fit_forest
from tallyhouse.scratch import materialize

REDACTED = "[SECRET]"
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

_CANDIDATE_PATTERNS = (
    re.compile(
        r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9_-]{8,}+)*+={0,2})"
    ),
    re.compile(r"""[=:][ \t]{0,4}["']?(?!//)([^\s"'`,;=:]{6,}+)"""),
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:][ \t]*["']?\Z""")
_CHARACTER_RUN_PATTERN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
_LETTER_BYTE_CLASSES = byte_classes(rb"[a-z]")
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
# Rarer context words would only leak the training rows' own labels into the features.
_MIN_OCCURRENCES = 10
_WORD_COUNT_BATCH_BYTES = 2**23
_PREDICTION_BATCH_SIZE = 2**14

_FINDING_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct(
    {
        "n_candidates": pa.int64(),
        "secrets": pa.list_(_FINDING_TYPE),
        "text": pa.string(),
    }
)


class Candidate(NamedTuple):
    """A ``value`` that may be a secret, with its document's ``path`` and the surrounding text."""

    path: str
    before: str
    value: str
    after: str

    def path_words(self) -> list[str]:
        return _split_words(self.path)

    def neighbours(self) -> list[str]:
        """Return the three words before the value, nearest first, and the word after it."""
        return (
            _split_words(self.before[-CONTEXT_CHARS:])[:-4:-1]
            + _split_words(self.after[:CONTEXT_CHARS])[:1]
        )


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for feature extraction: common words, their character bigrams, and the
    log-odds of a secret given a path word or neighbouring word."""

    words: frozenset[str]
    letter_pairs: frozenset[tuple[str, str]]
    path_odds: dict[str, float]
    neighbour_odds: dict[str, float]

    def features(self, candidate: Candidate) -> list[float]:
        value = candidate.value
        length = max(len(candidate.value), 1)
        path_scores = [
            self.path_odds.get(word, 0.0) for word in candidate.path_words()
        ] or [0.0]
        neighbour_scores = [
            self.neighbour_odds.get(word, 0.0) for word in candidate.neighbours()
        ] or [0.0]
        return [
            len(value),
            -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
            sum(map(str.isdigit, value)) / length,
            sum(map(str.isupper, value)) / length,
            sum(map(str.isalnum, value)) / length,
            len(_CHARACTER_RUN_PATTERN.findall(value)) / length,
            sum(map(self.letter_pairs.__contains__, pairwise(value.lower()))) / length,
            sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)) / length,
            self.covered_by_words(value.lower()) / length,
            min(path_scores),
            max(path_scores),
            neighbour_scores[0],
            min(neighbour_scores),
            max(neighbour_scores),
            bool(_ASSIGNMENT_PATTERN.search(candidate.before[-CONTEXT_CHARS:])),
            candidate.after.startswith(("'", '"')),
        ]

    def covered_by_words(self, value: str) -> int:
        """Count the characters covered by dictionary words, using left-to-right longest match."""
        n_covered = pos = 0
        while pos < len(value):
            lengths = range(
                min(_LONGEST_WORD, len(value) - pos), _SHORTEST_WORD - 1, -1
            )
            match_length = next(
                (n for n in lengths if value[pos : pos + n] in self.words), 0
            )
            n_covered, pos = n_covered + match_length, pos + max(match_length, 1)
        return n_covered

    def matrix(self, candidates: Iterable[Candidate]) -> np.ndarray:
        n_features = len(self.features(Candidate("", "", "", "")))
        return np.array([self.features(c) for c in candidates], np.float64).reshape(
            -1, n_features
        )


@dataclass(frozen=True)
class SecretModel:
    vocabulary: Vocabulary
    forest: list[Tree]

    def scores(self, candidates: Iterable[Candidate]) -> np.ndarray:
        """Return each candidate's mean tree prediction, from 0 (not a secret) to 1 (secret)."""
        features = self.vocabulary.matrix(candidates)
        return np.mean([tree.predict(features) for tree in self.forest], axis=0)


def find_common_words(docs: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return the most frequent words of ASCII letters across all texts, lowercased."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in Ragged.of_texts(pc.ascii_lower(batch.column(0))).slices(
                _WORD_COUNT_BATCH_BYTES
            ):
                starts, ends = find_runs(chunk, _LETTER_BYTE_CLASSES)
                lengths = ends - starts.values
                in_range = (lengths >= _SHORTEST_WORD) & (lengths <= _LONGEST_WORD)
                words = substrings(
                    chunk.values, starts.values[in_range], ends[in_range]
                ).cast(pa.string())
                yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_words, "word string, n bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    )
    # Use the histogram of word counts to find the minimum count among the most frequent words.
    min_count = cumulative_words = 0
    for min_count, n_words in (
        word_counts.groupBy("n").count().orderBy(desc("n")).take(max_words)
    ):
        if (cumulative_words := cumulative_words + n_words) >= max_words:
            break
    top_words = (
        word_counts.where(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(max_words)
    )
    return top_words.toArrow()["word"].to_pylist()


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 20_000,
    trees: int = 48,
    depth: int = 12,
) -> SecretModel:
    """Train on labelled findings: ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``max_findings`` distinct findings are sampled by hash. Null strings are treated as
    empty, and findings with a null label are skipped. With no findings, every candidate scores 0.
    """
    text_columns = [coalesce(name, lit("")).alias(name) for name in Candidate._fields]
    labelled = (
        findings.where("is_secret IS NOT NULL")
        .select(*text_columns, "is_secret")
        .distinct()
    )
    rows = (
        sample_by_hash(labelled, max_findings)
        .orderBy("draw")
        .drop("draw")
        .take(max_findings)
    )
    candidates = [Candidate(*row[:-1]) for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    vocabulary = Vocabulary(
        frozenset(dictionary),
        frozenset(pair for word in dictionary for pair in pairwise(word)),
        _log_odds(map(Candidate.path_words, candidates), labels),
        _log_odds(map(Candidate.neighbours, candidates), labels),
    )
    return SecretModel(
        vocabulary, fit_forest(vocabulary.matrix(candidates), labels, trees, depth)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``secrets`` and the redacted ``text`` for every row.

    A secret is a candidate that scores at least ``min_score``, reported with its ``start`` and
    ``end`` offsets in code points and its ``score``. Overlapping secrets are merged for redaction.
    ``path`` names the column containing the document's source path, where null means unknown.

    Null or empty texts have no candidates and are returned unchanged. No shuffle is required.
    Duplicate rows get the same result. Long texts are not truncated, null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    scanned = docs.select(
        "doc_id", "text", _scan_result_column(model, path, min_score).alias("scan")
    )
    redacted_text = coalesce("scan.text", "text").alias("text")
    return scanned.select("doc_id", "scan.n_candidates", "scan.secrets", redacted_text)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact ``text`` as ``scan_secrets`` does, leaving all other columns unchanged."""
    return docs.withColumn(
        "text", coalesce(_scan_result_column(model, path, min_score)["text"], "text")
    )


def find_candidates(text: str, path: str) -> Iterator[tuple[int, int, Candidate]]:
    """Yield ``(start, end, candidate)`` for each potential secret, ordered by position."""
    spans = {
        match.span(1)
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    for start, end in sorted(spans):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, end, Candidate(path, before, text[start:end], after)


def _scan_result_column(
    model: SecretModel, path: str | None, min_score: float
) -> Column:
    """Build a struct of ``n_candidates``, ``secrets`` and redacted ``text`` (null if unchanged)."""

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            _scan_batch(texts.to_pylist(), paths.to_pylist(), model, min_score),
            _RESULT_TYPE,
        )

    source_path = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    return scan(text_or_empty(), source_path)


def _scan_batch(
    texts: list[str], paths: list[str], model: SecretModel, min_score: float
) -> list[tuple]:
    candidate_counts = [0] * len(texts)
    secrets = [[] for _ in texts]
    candidates = (
        (row, *c)
        for row, doc in enumerate(zip(texts, paths))
        for c in find_candidates(*doc)
    )
    while batch := list(islice(candidates, _PREDICTION_BATCH_SIZE)):
        scores = model.scores(candidate for *_, candidate in batch)
        for (row, start, end, _), score in zip(batch, scores.tolist()):
            candidate_counts[row] += 1
            if score >= min_score:
                secrets[row].append((start, end, score))
    redacted_texts = [
        (
            REDACTED.join(
                split_around_spans(text, merged(secret[:2] for secret in doc_secrets))
            )
            if doc_secrets
            else None
        )
        for text, doc_secrets in zip(texts, secrets)
    ]
    return list(zip(candidate_counts, secrets, redacted_texts))


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _log_odds(word_lists: Iterable[list[str]], labels: np.ndarray) -> dict[str, float]:
    """Return each word's smoothed log-likelihood ratio for secrets versus false positives."""
    counts_by_label = {True: Counter(), False: Counter()}
    for words, label in zip(word_lists, labels.tolist()):
        counts_by_label[label].update(set(words))
    prior = (labels.sum() + 1) / (len(labels) + 2)
    return {
        word: math.log(counts_by_label[True][word] / prior + _MIN_OCCURRENCES)
        - math.log(counts_by_label[False][word] / (1 - prior) + _MIN_OCCURRENCES)
        for word, occurrences in (
            counts_by_label[True] + counts_by_label[False]
        ).items()
        if occurrences >= _MIN_OCCURRENCES
    }
