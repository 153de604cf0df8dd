"""Base spans against brute force, added ones on unseen texts. All personal data is made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.personal_data import (
    fit_platt_scaling,
    find_personal_data,
    fit_span_model,
    find_precision_threshold,
    redact_personal_data,
)
from tallyhouse.llm.queries import personal_data_report
from tallyhouse.llm.span_candidates import KINDS
from tallyhouse.llm.trees import fit_boosted, sigmoid
from tests.llm.brute_force import find_regex_pii_spans, sha256_hex
from tests.llm.corpora import (
    assert_documents,
    assert_rows,
    documents,
    build_edge_case_corpus,
    generate_prose,
    sample_rows,
)

# (PII kind, preceding word, value template where # is a random digit)
CASES = [
    ("phone", "call", "##########"),
    (None, "order", "##########"),
    ("phone", "or", "(2##) ###-####"),
    (None, "on", "20##-0#-1#"),
    ("card", "with", "#### #### #### ####"),
    ("email", "to", "ann## [at] example [dot] org"),
    ("ip", "from", "10[.]#[.]##[.]##"),
    (None, "version", "9##.#.#.#"),
]
PII_EDGE_CASES = [
    "a@b.c+d@e.f..g@h.i a@b @c.d x@y.z-",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000001.02.3.255 1.2.3.",
    "4111 1111-1111 1111, 4111111111111112, 4111  1111 1111 1111, 1 4111111111111111",
    "+1 (234) 567-8901. +12345678 ++4912345678901234 +1.2.3.4.5.6.7.8.9) +4222222222222",
    "\U0001f600é\ufeff 10.0.0.1\n4111111111111111@10.0.0.2",
]


def generate_labelled_rows(seed: int, count: int) -> list[dict]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        kind, context_word, template = CASES[doc_id % len(CASES)]
        prefix = f"{generate_prose(rng, 5)} {context_word} "
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": f"{prefix}{value} {generate_prose(rng, 3)}",
                "spans": spans,
            }
        )
    return rows


def expected_report_rows(rows) -> list[tuple]:
    doc_spans = [(doc_id, find_regex_pii_spans(text)) for doc_id, text in rows]
    return [
        (
            doc_id,
            *[sum(span[0] == kind for span in spans) for kind in KINDS],
            sha256_hex(",".join("{}:{}:{}".format(*span) for span in spans)),
        )
        for doc_id, spans in doc_spans
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    unlabelled_row = {"doc_id": None, "text": "call 1234567890", "spans": None}
    return spark.createDataFrame(
        pa.Table.from_pylist([*generate_labelled_rows(0, 800), unlabelled_row])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_span_model(labelled, trees=20)


def test_base_spans_match_brute_force_on_sample(spark, sample_tables, model):
    report_df = personal_data_report(
        read_corpus_table(spark, sample_tables, "documents"), model
    )
    assert_rows(
        report_df.drop("spans"),
        expected_report_rows(sample_rows(sample_tables, "documents", "doc_id", "text")),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_base_spans_are_exact_and_preserved_on_edge_cases_and_random_texts(
    spark, model
):
    rng = random.Random(12)
    fragments = [*"a@@..+- ()é", "1", "25", "4111", "1.2", "b.c", "0000"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    rows = (
        build_edge_case_corpus()
        + list(enumerate(PII_EDGE_CASES + random_texts, 200))
        + [(None, PII_EDGE_CASES[0])] * 2
    )
    report_df = personal_data_report(documents(spark, rows), model)
    assert_rows(report_df.drop("spans"), expected_report_rows(rows))
    text_by_id = dict(rows)
    for doc_id, spans in (
        report_df.filter("doc_id >= 200").select("doc_id", "spans").collect()
    ):
        assert {
            "{}:{}:{}".format(*span)
            for span in find_regex_pii_spans(text_by_id[doc_id])
        } <= set(spans.split(","))


def test_very_long_runs_neither_overflow_nor_take_quadratic_time(spark, model):
    long_runs = [
        "a" * 300_000 + " @",
        "7" * 300_000 + ".1",
        "1 " * 150_000,
        "+1" + " " * 300_000,
    ]
    rows = list(enumerate([*long_runs, "a@" + "b." * 150_000, "1.1.1.1 x " * 20_000]))
    spans_df = find_personal_data(documents(spark, rows), model)
    base_span_count = size(F.filter("spans", lambda span: span.is_base))
    assert_rows(
        spans_df.select("doc_id", base_span_count), enumerate([0, 0, 0, 0, 1, 20_000])
    )


def test_model_detects_spans_in_unseen_texts(spark, model):
    held_out_rows = generate_labelled_rows(1, 400)
    docs = documents(spark, [(row["doc_id"], row["text"]) for row in held_out_rows])
    spans_by_id = dict(find_personal_data(docs, model).collect())
    predicted_spans = [
        [
            {field: span[field] for field in ("kind", "start", "end")}
            for span in spans_by_id[n]
        ]
        for n in range(400)
    ]
    assert (
        np.mean(
            [
                spans == row["spans"]
                for spans, row in zip(predicted_spans, held_out_rows)
            ]
        )
        >= 0.98
    )


def test_redaction_replaces_only_detected_spans(spark, model):
    expected_by_text = {
        "\U0001f600 a@b.org\ufeff, call 5550123456": "\U0001f600 [EMAIL]\ufeff, call [PHONE]",
        "4111111111111111@10.0.0.2!": "[EMAIL]!",
        "my order 5550123456": "my order 5550123456",
        None: None,
    }
    redacted_df = redact_personal_data(
        documents(spark, enumerate(expected_by_text)), model
    )
    assert_documents(redacted_df, enumerate(expected_by_text.values()))


def test_without_labels_only_base_spans_are_found(spark, labelled):
    untrained_model = fit_span_model(labelled.limit(0))
    docs = documents(spark, [(1, "call 5550123456 or a@b.org")])
    assert_rows(
        personal_data_report(docs, untrained_model).select("spans"), [("email:19:26",)]
    )
    assert personal_data_report(docs.limit(0), untrained_model).collect() == []


def test_tree_predictions_match_in_numpy_and_sql(spark):
    features = np.random.default_rng(0).normal(size=(300, 2))
    labels = features[:, 0] * features[:, 1] > 0
    trees = fit_boosted(features, labels, trees=15, depth=3)
    margins = sum(tree.predict(features) for tree in trees)
    assert np.mean((margins > 0) == labels) > 0.95
    features_df = spark.createDataFrame(pa.table(list(features.T), ["x", "y"]))
    sql_margins = features_df.selectExpr(
        " + ".join(tree.sql(["x", "y"]) for tree in trees)
    ).collect()
    assert [margin for (margin,) in sql_margins] == pytest.approx(margins)


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_precision():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    slope, intercept = fit_platt_scaling(margins, labels)
    assert (slope, intercept) == pytest.approx((0.5, -1), abs=0.05)
    probabilities = sigmoid(slope * margins + intercept)
    assert (
        0.9
        <= labels[
            probabilities >= find_precision_threshold(probabilities, labels, 0.9)
        ].mean()
        < 0.91
    )
