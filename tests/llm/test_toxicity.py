"""Test positive-unlabelled (PU) learning: risk gradient, held-out accuracy and label leakage."""

import random
import zlib

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import (
    SparseRows,
    fit_toxicity,
    pu_gradient,
    score_toxicity,
)
from tests.checking import collect_sorted_rows
from tests.llm.corpora import (
    assert_rows,
    documents,
    build_edge_case_corpus,
    generate_prose,
    sample_rows,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall_meet_threshold(spark, large_tables):
    labels = dict(sample_rows(large_tables, "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, large_tables).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1
        for row in scored_rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = predictions_and_labels.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + predictions_and_labels.count((0, 1))
    )
    assert true_positives >= 0.9 * (
        true_positives + predictions_and_labels.count((1, 0))
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    labels = pq.read_table(f"{sample_tables}/labels.parquet")
    held_out_mask = [is_held_out(doc_id) for doc_id in labels["doc_id"].to_pylist()]
    flipped_labels = pc.if_else(
        held_out_mask, pc.subtract(1, labels["toxic"]), labels["toxic"]
    )
    pq.write_table(
        labels.drop("toxic").append_column("toxic", flipped_labels),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert collect_sorted_rows(toxicity_scores(spark, tmp_path)) == collect_sorted_rows(
        toxicity_scores(spark, sample_tables)
    )


def test_detects_unlabelled_toxic_texts(spark):
    # The insult is made up for the test.
    rng = random.Random(2)
    toxic_rows = [
        (1000 + n, f"{generate_prose(rng, 20)} Blorfhead! {generate_prose(rng, 20)}")
        for n in range(60)
    ]
    clean_rows = [
        (2000 + n, generate_prose(rng, 40)) for n in range(200)
    ] + build_edge_case_corpus()
    docs = documents(spark, toxic_rows + clean_rows)
    model = fit_toxicity(
        documents(spark, toxic_rows[:20]),
        docs,
        len(toxic_rows) / len(toxic_rows + clean_rows),
    )
    expected = [(doc_id, 1) for doc_id, _ in toxic_rows] + [
        (doc_id, 0) for doc_id, _ in clean_rows
    ]
    assert_rows(score_toxicity(docs, model).drop("score"), expected)


@pytest.mark.parametrize(("prior", "is_negative"), [(0.2, False), (0.9, True)])
def test_gradient_matches_finite_differences_of_corrected_risk(prior, is_negative):
    def logistic_loss(margins):
        return np.logaddexp(0, margins), 1 / (1 + np.exp(-margins))

    def to_sparse(matrix):
        return SparseRows(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)

    def objective(weights):
        negative_class_risk = (
            logistic_loss(unlabelled @ weights)[0].mean()
            - prior * logistic_loss(positives @ weights)[0].mean()
        )
        assert (negative_class_risk < 0) == is_negative
        return (
            -negative_class_risk
            if is_negative
            else negative_class_risk
            + prior * logistic_loss(-positives @ weights)[0].mean()
        )

    rng = np.random.default_rng(0)
    weights = np.ones(3)
    positives = rng.normal(1, 1, (9, 3))
    unlabelled = rng.normal(0, 1, (30, 3))
    numerical_gradient = [
        (objective(weights + d) - objective(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(3)
    ]
    gradient = pu_gradient(
        to_sparse(positives), to_sparse(unlabelled), prior, weights, logistic_loss
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_scores_are_zero_without_training_examples(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a b"), (None, None)])
    assert_rows(
        score_toxicity(docs, fit_toxicity(empty_docs, docs, 0.1)),
        [(1, 0, 0), (None, 0, 0)],
    )
    assert (
        score_toxicity(empty_docs, fit_toxicity(docs, empty_docs, 0.1)).collect() == []
    )


def test_blank_training_examples_produce_finite_scores(spark):
    blank_docs = documents(spark, [(1, ""), (2, None)])
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(
            blank_docs, fit_toxicity(blank_docs, blank_docs, 1)
        ).collect()
    )
