"""Check detection and removal of repeated byte windows against brute force."""

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import radix, substring_dedup
from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.radix import iter_anchored_chunks, flag_repeated_suffixes
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tests.llm.brute_force import sha256_hex, expected_substring_dedup_rows, windows
from tests.llm.corpora import (
    assert_rows,
    documents,
    build_edge_case_corpus,
    generate_prose,
    sample_rows,
)


@given(st.text("a\0", min_size=30, max_size=300), st.integers(1, 30))
@settings(deadline=None, database=None)
def test_radix_sort_flags_exactly_the_repeated_windows(text, depth):
    all_windows = windows(text.encode(), depth)
    starts = np.arange(len(all_windows))
    is_repeated = flag_repeated_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, starts * 0, depth
    )
    assert is_repeated.tolist() == [
        all_windows.count(window) > 1 for window in all_windows
    ]


@given(
    st.lists(st.text("ab", max_size=60), min_size=1),
    st.integers(1, 12),
    st.integers(0, 9),
)
@settings(deadline=None, database=None)
def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_bytes
):
    window_size = ngram_size + extra_bytes
    position_counts = Counter()
    anchors_by_window = defaultdict(set)
    with mock.patch.object(radix, "SLICE_BYTES", 25):
        for chunks in iter_anchored_chunks(
            Ragged.of_texts(pa.array(texts)), window_size, ngram_size
        ):
            for row, start, length, anchor, _ in zip(*chunks):
                for offset, window in enumerate(
                    windows(texts[row][start : start + length], window_size), start
                ):
                    position_counts[row, offset] += 1
                    anchors_by_window[window].add(anchor)
    assert position_counts == {
        (row, offset): 1
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    }
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_deduplication_matches_brute_force_on_sample(spark, sample_tables):
    reference_rows = expected_substring_dedup_rows(
        sample_rows(sample_tables, "documents", "doc_id", "text"), 200
    )
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans), sha256_hex(deduped))
        for doc_id, n_bytes, spans, deduped in reference_rows
    ]
    assert_rows(repeated_substrings(spark, sample_tables), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("size", [21, 200])
def test_deduplication_matches_brute_force_on_edge_cases(spark, size):
    passage = "".join(random.Random(10).choices("0123456789", k=size))
    boundary_texts = [
        f"é{passage[1:]}é",
        f"è{passage[1:]}è",
        f"<{passage[::-1][1:]}>",
        f"[{passage[::-1][1:]}]",
    ]
    rows = build_edge_case_corpus() + list(
        enumerate([*boundary_texts, "y" * size, "z" * (size + 1)], 200)
    )
    assert_rows(
        remove_repeated_substrings(documents(spark, rows), size),
        expected_substring_dedup_rows(rows, size),
    )


def test_skewed_anchors_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SORT_BYTES", 600)
    rng = random.Random(11)
    shared_substring = generate_prose(rng, 9)[:32]
    rows = [
        (n, shared_substring.join("".join(rng.choices("ab", k=12)) for _ in "12"))
        for n in range(150)
    ]
    with mock.patch.object(
        substring_dedup, "_divided", wraps=substring_dedup._divided
    ) as split_spy:
        result_df = remove_repeated_substrings(documents(spark, rows), 41)
    assert split_spy.call_count > 1
    assert_rows(result_df, expected_substring_dedup_rows(rows, 41))


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_input_shorter_than_window_is_unchanged(spark, rows):
    assert_rows(
        remove_repeated_substrings(documents(spark, rows)),
        expected_substring_dedup_rows(rows, 200),
    )
