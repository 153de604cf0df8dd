"""Test that models round-trip exactly through save and load."""

import numpy as np
import pytest

from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.personal_data import SpanModel
from tallyhouse.llm.secret_scan import SecretModel, Vocabulary
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.trees import Tree

TREES = [
    Tree(0.1, 2, 1 / 3, Tree(-1e-300), Tree(0.0, 1, 7.5, Tree(0.0), Tree(2.0))),
    Tree(0.7),
]
VOCABULARY = Vocabulary(
    frozenset({"clé", "key"}), frozenset({("k", "e")}), {"docs": -0.1}, {}
)


@pytest.mark.parametrize(
    ("kind", "model"),
    [
        (
            "personal-data",
            SpanModel(TREES, 1.1, -0.2, {"email": 0.5, "card": float("inf")}),
        ),
        ("secrets", SecretModel(VOCABULARY, TREES)),
    ],
)
def test_tree_models_and_vocabulary_round_trip(spark, tmp_path, kind, model):
    save_model(spark, f"{tmp_path}/model", model)
    assert load_model(spark, f"{tmp_path}/model", kind) == model


@pytest.mark.parametrize(
    ("cues", "weights"), [([], [0, -np.inf]), ([7], [0.1, 1 / 3, -2])]
)
def test_toxicity_model_round_trips(spark, tmp_path, cues, weights):
    model = ToxicityModel(np.array(cues, np.int64), np.array(weights))
    save_model(spark, f"{tmp_path}/model", model)
    loaded = load_model(spark, f"{tmp_path}/model", "toxicity")
    np.testing.assert_array_equal(loaded.cues, model.cues, strict=True)
    np.testing.assert_array_equal(loaded.weights, model.weights, strict=True)


def test_rejects_overwrite_and_mismatched_model_kind(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    ratios = np.random.default_rng(0).normal(size=100)
    save_model(spark, model_path, ratios)
    with pytest.raises(FileExistsError):
        save_model(spark, model_path, np.zeros(3))
    with pytest.raises(ValueError, match="a model of quality"):
        load_model(spark, model_path, "toxicity")
    np.testing.assert_array_equal(
        load_model(spark, model_path, "quality"), ratios, strict=True
    )
