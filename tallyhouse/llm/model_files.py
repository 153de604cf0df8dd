"""Save and load fitted models so that training and inference can run in separate jobs.

A model directory contains ``model.json``, which stores only plain data, so loading it executes no
code. The directory can be on any file system that Spark can access.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.llm.personal_data import SpanModel
from tallyhouse.llm.secret_scan import SecretModel, Vocabulary
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.trees import Tree
from tallyhouse.locations import Location
from tallyhouse.sinks.folders import appearing_whole

Model = np.ndarray | ToxicityModel | SpanModel | SecretModel

_MODEL_FILE = "model.json"


def save_model(spark: SparkSession, model_dir: str, model: Model) -> None:
    """Write a model, or the log ratios of the quality rules, to a new directory."""
    [kind] = [
        name
        for name, spec in _MODEL_KINDS.items()
        if isinstance(model, spec.model_type)
    ]
    model_json = json.dumps({"kind": kind, "model": model}, default=_to_serializable)
    with appearing_whole(spark, model_dir) as staging_dir:
        (Location(spark, staging_dir) / _MODEL_FILE).write_text(model_json)


def load_model(spark: SparkSession, model_dir: str, kind: str) -> Model:
    """The saved model of a ``kind``: quality, toxicity, personal-data or secrets.

    It scores exactly as it did before it was saved. A model of another kind is refused.
    """
    saved = json.loads((Location(spark, model_dir) / _MODEL_FILE).read_text())
    if saved["kind"] != kind:
        raise ValueError(f"{model_dir} holds a model of {saved['kind']}, not of {kind}")
    return _MODEL_KINDS[kind].restore(saved["model"])


def _to_serializable(value: object) -> list | dict:
    if isinstance(value, np.ndarray):
        return value.tolist()
    return sorted(value) if isinstance(value, frozenset) else vars(value)


def _deserialize_tree(node: dict) -> Tree:
    return Tree(
        **node
        | {
            side: _deserialize_tree(node[side])
            for side in ("low", "high")
            if node[side]
        }
    )


def _deserialize_toxicity_model(saved: dict) -> ToxicityModel:
    return ToxicityModel(np.array(saved["cues"], np.int64), np.array(saved["weights"]))


def _deserialize_span_model(saved: dict) -> SpanModel:
    return SpanModel(**saved | {"trees": list(map(_deserialize_tree, saved["trees"]))})


def _deserialize_secret_model(saved: dict) -> SecretModel:
    saved_vocab = saved["vocabulary"]
    words = frozenset(saved_vocab["words"])
    pairs = frozenset(map(tuple, saved_vocab["letter_pairs"]))
    vocabulary = Vocabulary(
        words, pairs, saved_vocab["path_odds"], saved_vocab["neighbour_odds"]
    )
    return SecretModel(vocabulary, list(map(_deserialize_tree, saved["forest"])))


class _ModelKind(NamedTuple):
    model_type: type
    restore: Callable[[Any], Model]


_MODEL_KINDS = {
    "quality": _ModelKind(np.ndarray, np.array),
    "toxicity": _ModelKind(ToxicityModel, _deserialize_toxicity_model),
    "personal-data": _ModelKind(SpanModel, _deserialize_span_model),
    "secrets": _ModelKind(SecretModel, _deserialize_secret_model),
}
