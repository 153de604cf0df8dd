"""Random forests and gradient-boosted trees, fitted on a bounded sample of labelled rows.

A fitted tree is plain data. It can be evaluated on numpy arrays inside a task or as a SQL
expression, so scoring a corpus needs neither a shuffle nor a model server.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf ``value``, or a split into ``low`` (<= ``threshold``) and ``high``."""

    value: float
    feature: int = 0
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.empty(len(features))
        stack = [(self, np.arange(len(features)))]
        while stack:
            node, rows = stack.pop()
            if node.low is None or not len(rows):
                predictions[rows] = node.value
            else:
                is_low = features[rows, node.feature] <= node.threshold
                stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
        return predictions

    def sql(self, columns: Sequence[str]) -> str:
        if self.low is None:
            return f"{self.value!r}D"
        condition = f"{columns[self.feature]} <= {self.threshold!r}D"
        return f"IF({condition}, {self.low.sql(columns)}, {self.high.sql(columns)})"


def fit_forest(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> list[Tree]:
    """Fit a random forest whose mean prediction is the positive-class probability. Each tree uses
    a bootstrap sample of the rows and a random subset of the features at each split."""
    rng = np.random.default_rng(0)
    n_rows, n_features = features.shape

    def sample_features() -> np.ndarray:
        return rng.choice(n_features, math.isqrt(n_features) + 1, replace=False)

    samples = (rng.integers(max(n_rows, 1), size=n_rows) for _ in range(trees))
    targets = labels.astype(float)
    weights = np.ones(n_rows)
    return [
        _grow_tree(features[s], targets[s], weights, depth, 1e-9, sample_features)
        for s in samples
    ]


def fit_boosted(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit boosted trees by Newton steps on the logistic loss; their outputs sum to the log-odds."""
    ensemble, margins = [], np.zeros(len(labels))
    all_features = range(features.shape[1])
    for _ in range(trees):
        probs = sigmoid(margins)
        targets = learning_rate * (labels - probs)
        hessians = probs * (1 - probs)
        ensemble.append(
            _grow_tree(features, targets, hessians, depth, 1.0, lambda: all_features)
        )
        margins += ensemble[-1].predict(features)
    return ensemble


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _grow_tree(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: int,
    l2_penalty: float,
    select_features: Callable[[], Iterable[int]],
) -> Tree:
    """Grow a least-squares tree with leaf values ``sum(targets) / (sum(weights) + l2_penalty)``."""
    total, weight = targets.sum(), weights.sum()
    value = float(total / (weight + l2_penalty))
    best_score, split = total * value + 1e-6, None
    for feature in (
        select_features() if depth and len(targets) > 1 and np.ptp(targets) else ()
    ):
        order = np.argsort(features[:, feature], kind="stable")
        column = features[order, feature]
        low_total = np.cumsum(targets[order])[:-1]
        low_weight = np.cumsum(weights[order])[:-1]
        scores = low_total**2 / (low_weight + l2_penalty)
        scores += (total - low_total) ** 2 / (weight - low_weight + l2_penalty)
        scores[column[1:] == column[:-1]] = -np.inf
        if scores[i := scores.argmax()] > best_score:
            best_score = scores[i]
            split = (int(feature), float(column[i] + column[i + 1]) / 2)
    if split is None:
        return Tree(value)
    is_low = features[:, split[0]] <= split[1]
    low, high = (
        _grow_tree(
            features[mask],
            targets[mask],
            weights[mask],
            depth - 1,
            l2_penalty,
            select_features,
        )
        for mask in (is_low, ~is_low)
    )
    return Tree(value, *split, low, high)
