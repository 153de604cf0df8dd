"""Check SimHash fingerprints, near-duplicate edges and groups against brute force."""

import random

import pytest

from tallyhouse.llm import components, simhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.queries import simhash_groups
from tallyhouse.llm.simhash import (
    choose_block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.brute_force import cluster_fingerprints, expected_simhash_rows
from tests.llm.corpora import (
    assert_documents,
    assert_rows,
    documents,
    build_edge_case_corpus,
    generate_prose,
    sample_rows,
)
from tests.shops import create_df


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def test_groups_match_brute_force_on_sample(spark, sample_tables):
    expected = expected_simhash_rows(
        sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_rows(
        simhash_groups(spark, sample_tables),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_match_brute_force_on_edge_cases(spark):
    rows = build_edge_case_corpus()
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_simhash_rows(rows)
    ]
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 3000) for seed in range(3)
    )
    expected = [(1, text_a), (2, text_b), (3, None), (None, text_c)]
    duplicates = [(5, f"{text_a} more"), (None, text_a), (2, text_b), (4, " ")]
    assert_documents(
        drop_near_duplicates(documents(spark, duplicates + expected)), expected
    )


def test_skewed_buckets_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE_SIZE", 16)
    monkeypatch.setattr(simhash, "_MOST_TILES_PER_BUCKET", 12)
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        flip_bits(base_fingerprint, rng.sample(range(30, 64), rng.randint(0, 7)))
        for _ in range(500)
    }
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints]), 4
    )
    roots = {
        value: min(group)
        for value, group in cluster_fingerprints(fingerprints, 4).items()
    }
    assert_rows(
        connected_components(edges_df),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**13])
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(count):
    masks = choose_block_masks(count, 4)
    rng = random.Random(6)
    for _ in range(2000):
        differing_bits = flip_bits(0, rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_connected_components_handles_chain_and_star_with_two_edges_per_task(
    spark, settings, monkeypatch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 2)
    chain = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 120)],
        (5, 5),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 120), 200]
    ]
    assert_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
