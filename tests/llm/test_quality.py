"""Check quality metrics against brute force and quality verdicts against held-out labels."""

import random

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.quality import fit_log_ratios, judge_quality, keep_quality
from tallyhouse.llm.queries import fit_quality_ratios, quality_verdicts
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    assert_documents,
    assert_rows,
    documents,
    build_edge_case_corpus,
    generate_prose,
    sample_rows,
)

REPETITIVE_DOCUMENTS = [
    (200, "a b c d e f a b c d e " + " ".join(map(str, range(39)))),
    (201, "a b c d e f a b c d e " + " ".join(map(str, range(38)))),
    (202, "x | y\n \n \nx | y\nx | y\r\n<#>\n\nx | y"),
]


def test_metrics_match_brute_force_on_sample(spark, sample_tables):
    rows = sample_rows(sample_tables, "documents", "doc_id", "text")
    metrics_df = quality_verdicts(spark, sample_tables).drop("kept", "score")
    assert_rows(
        metrics_df, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )


def test_only_heuristic_rules_apply_without_trusted_texts(spark):
    rows = build_edge_case_corpus() + REPETITIVE_DOCUMENTS
    docs = documents(spark, rows)
    log_ratios = fit_log_ratios(documents(spark, []), docs)
    expected_metrics = [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert_rows(
        judge_quality(docs, log_ratios),
        [(*row, not row[-1], 0.0) for row in expected_metrics],
    )
    passing_rows = [
        row for row, metrics in zip(rows, expected_metrics) if not metrics[-1]
    ]
    assert_documents(keep_quality(docs, log_ratios, min_score=0.0), passing_rows)


def test_verdicts_agree_with_held_out_labels(spark, large_tables):
    docs, labels = (
        read_corpus_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    verdicts_df = judge_quality(
        docs, fit_quality_ratios(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        verdicts_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert held_out[held_out.quality == 1].kept.all()
    assert held_out[held_out.quality == 0].kept.mean() < 0.05


def test_score_does_not_depend_on_length(spark):
    rng = random.Random(1)
    clean_rows = [(n, generate_prose(rng, 300)) for n in range(30)]
    low_quality_rows = [
        (n + 30, generate_prose(rng, 300).upper().replace(" ", "!! "))
        for n in range(10)
    ]
    log_ratios = fit_log_ratios(
        documents(spark, clean_rows), documents(spark, clean_rows + low_quality_rows)
    )
    texts = [
        " ".join([text] * repeats)
        for text in (clean_rows[0][1], low_quality_rows[0][1])
        for repeats in (1, 20)
    ]
    verdicts = (
        judge_quality(documents(spark, enumerate(texts)), log_ratios)
        .orderBy("doc_id")
        .collect()
    )
    scores = np.array([row.score for row in verdicts])
    assert scores[0::2] == pytest.approx(scores[1::2], abs=0.02)
    assert scores[0] > 0 > -1 > scores[2]


def test_empty_input_produces_no_rows(spark):
    docs = documents(spark, [])
    assert judge_quality(docs, fit_log_ratios(docs, docs)).collect() == []
