"""Test the suffix array, LCP array and line deduplication against a brute-force reference."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from tallyhouse.llm import suffix_array as suffixes
from tallyhouse.llm.line_dedup import MIN_CHARS, deduplicate_lines, drop_repeated_lines
from tallyhouse.llm.queries import deduplicated_lines
from tallyhouse.llm.suffix_array import (
    compute_lcp_array,
    find_longest_previous_factors,
    build_suffix_array,
)
from tallyhouse.scratch import materialize
from tests.llm.brute_force import expected_line_dedup_rows
from tests.llm.corpora import (
    assert_documents,
    assert_rows,
    documents,
    build_edge_case_corpus,
    sample_rows,
)
from tests.shops import create_df

SYMBOLS_SCHEMA = "doc_no bigint, doc_digest bigint, pos int, major bigint, minor bigint"


def test_suffix_order_lcp_and_previous_factors_across_tasks_and_blocks(
    spark, settings, monkeypatch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(suffixes, "_BLOCK_SIZE", 9)
    rng = random.Random(9)
    texts = [
        rng.choices([1, 2, 3, None], [9, 4, 1, 1], k=rng.randint(1, 30))
        for _ in range(40)
    ]
    texts += [texts[0], [1] * 21, [1, 2] * 9, *[[3]] * 99]
    suffix_by_key = {
        (doc_no, 0, pos): text[pos : [*text, None].index(None, pos)]
        for doc_no, text in enumerate(texts)
        for pos, symbol in enumerate(text)
        if symbol
    }
    symbols_df = create_df(
        spark,
        SYMBOLS_SCHEMA,
        [(*key, suffix[0], 0) for key, suffix in suffix_by_key.items()],
    )
    lcp_df = materialize(compute_lcp_array(build_suffix_array(symbols_df)))

    sorted_keys = sorted(suffix_by_key, key=suffix_by_key.get)
    lcps = [
        0,
        *(
            len(commonprefix([suffix_by_key[a], suffix_by_key[b]]))
            for a, b in pairwise(sorted_keys)
        ),
    ]
    expected = [(*key, rank, lcps[rank]) for rank, key in enumerate(sorted_keys)]
    assert_rows(lcp_df, expected)
    factor_lengths = {
        key: max(
            len(commonprefix([suffix, suffix_by_key[other]])) * (other < key)
            for other in suffix_by_key
        )
        for key, suffix in suffix_by_key.items()
    }
    assert_rows(
        find_longest_previous_factors(lcp_df),
        [(*key, n) for key, n in factor_lengths.items() if n],
    )


def test_matches_reference_on_sample_data(spark, sample_tables):
    reference_rows = expected_line_dedup_rows(
        sorted(sample_rows(sample_tables, "documents", "doc_id", "text")), 1, MIN_CHARS
    )
    expected = [
        (doc_id, n_lines, sum(end - start for start, end in runs), len(runs), text)
        for doc_id, n_lines, runs, text in reference_rows
    ]
    assert_rows(deduplicated_lines(spark, sample_tables), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_matches_reference_on_edge_cases(spark):
    rows = sorted(
        [*build_edge_case_corpus(), (50, "a\nb\n" * 4), (51, "b\na\nc")],
        key=lambda r: (r[0] is None, r[0]),
    )
    actual_df = deduplicate_lines(documents(spark, rows), min_lines=2, min_chars=2)
    assert_rows(actual_df, expected_line_dedup_rows(rows, min_lines=2, min_chars=2))


def test_drops_short_lines_only_within_longer_repeated_runs(spark):
    notice = "All rights are reserved by the owner."
    rows = [
        (1, f"{notice}\nYes."),
        (2, f"Mine.\n{notice}\nYes."),
        (3, "Yes."),
        (4, notice),
        (5, None),
    ]
    expected = [rows[0], (2, "Mine."), rows[2], rows[4]]
    assert_documents(drop_repeated_lines(documents(spark, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_rows(
        deduplicate_lines(documents(spark, rows)),
        expected_line_dedup_rows(rows, 1, MIN_CHARS),
    )
