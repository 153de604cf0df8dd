"""Test decontamination against a brute-force reference. The benchmark items are synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_overlap
from tallyhouse.scratch import materialize
from tests.llm.brute_force import expected_contamination_rows, sha256_hex
from tests.llm.corpora import (
    assert_documents,
    assert_rows,
    documents,
    build_edge_case_corpus,
    sample_rows,
)
from tests.shops import create_df

QUESTION = "What is the capital of the country whose flag has 12 stars?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "two THREE"),
    (9, "two THREE"),
    (3, "straße"),
    (4, "àé"),
    (5, "k"),
    (6, "ha ha ha ha"),
    (None, "one"),
    (7, None),
    (8, "?!"),
]


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "0 AS words", "0 AS window"
    )


def test_matches_reference_on_sample_data(spark, sample_tables):
    rows = sample_rows(sample_tables, "documents", "doc_id", "text")
    reference_rows = expected_contamination_rows(
        rows, sample_rows(sample_tables, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256_hex(",".join(ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, sample_tables), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_matches_reference_on_edge_cases(spark):
    words = QUESTION.split()
    overlapping_texts = [
        QUESTION,
        "_".join(words[2:]),
        " ".join(words[:9]),
        f"So: {QUESTION} {QUESTION} End.",
    ]
    rows = build_edge_case_corpus() + list(enumerate(overlapping_texts, 200))
    actual_df = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_rows(actual_df, expected_contamination_rows(rows, BENCHMARK_ITEMS))


def test_splits_words_on_all_separators_without_slow_regex_ranges(spark, monkeypatch):
    def capture_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_parquet(writer, path)

    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    chars = [*map(chr, range(256)), "\u2003", "\U0001f600"]
    rows = [(n, f"{char}Two{char}{char}three{char}") for n, char in enumerate(chars)]
    actual_df = materialize(
        find_contamination(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS))
    )
    assert_rows(actual_df, expected_contamination_rows(rows, BENCHMARK_ITEMS))
    assert not re.search(r"\\x\w\w-\\x\w\w", "".join(plans))


def test_matches_reference_with_small_vocabulary_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", 1)
    rng = random.Random(8)
    rows, items = (
        [
            (n, " ".join(rng.choices("abc", k=rng.randint(4, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((60, 25), (12, 9))
    )
    expected = expected_contamination_rows(rows, items, size=6)
    docs_df = documents(spark, rows)
    assert_rows(
        find_contamination(docs_df, benchmark(spark, items), window_words=6), expected
    )
    clean_rows = [
        row for row, (_, _, positions, _) in zip(rows, expected) if not positions
    ]
    assert_documents(
        drop_contaminated(docs_df, benchmark(spark, items), window_words=6), clean_rows
    )


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    words = list("abcdefghij")
    variants = [[*words[:pos], "x", *words[pos + 1 :]] for pos in range(10)] + [
        list("abxdefgxij")
    ]
    docs_df = documents(spark, enumerate(map(" ".join, variants)))
    actual_df = find_contamination(
        docs_df, benchmark(spark, [(1, " ".join(words))]), min_containment=0.6
    )
    assert_rows(
        actual_df.select("doc_id", "item_ids"),
        [(n, ["1"] * (n < 10)) for n in range(11)],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, QUESTION)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    actual_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(actual_df, expected_contamination_rows(rows, items))
