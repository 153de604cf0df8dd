"""Check token counts and packed sequences against the reference ``tokenizers`` library."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_sequences,
    pack_documents,
)
from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
    packed_pieces,
)
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizing import BatchEncoder, read_tokenizer
from tests.checking import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    build_edge_case_corpus,
    sample_rows,
)

FRAGMENTS = [
    *"aaZ .,:!?'\n\t\r09\x1c\x85\u00a0\u2003\u3000\u0301éΣ首\U0001f600<|>",
    *[
        "  ",
        "'s",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "...",
        "\n\n",
    ],
]


def encode_with_reference_tokenizer(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


class TestCounts:
    def test_counts_match_reference_on_sample(self, spark, sample_tables):
        doc_ids, texts = zip(*sample_rows(sample_tables, "documents", "doc_id", "text"))
        counts = map(len, encode_with_reference_tokenizer(COUNTING_TOKENIZER, texts))
        expected = [
            (doc_id, len(text.encode()), n, n > 512)
            for doc_id, text, n in zip(doc_ids, texts, counts)
        ]
        assert_rows(document_token_counts(spark, sample_tables), expected)

    def test_counts_match_reference_on_edge_cases_and_random_texts(self, spark):
        doc_ids, texts = zip(
            *build_edge_case_corpus(),
            *enumerate(generate_random_texts(20_000)),
            (5, "ab" * 50_000 + "=" * 999),
        )
        counts = map(len, encode_with_reference_tokenizer(COUNTING_TOKENIZER, texts))
        expected = [
            (doc_id, len((text or "").encode()), n)
            for doc_id, text, n in zip(doc_ids, texts, counts)
        ]
        docs = documents(spark, zip(doc_ids, texts))
        assert_rows(count_tokens(docs, read_tokenizer(COUNTING_TOKENIZER)), expected)

    @pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
    def test_null_or_empty_input_has_zero_counts(self, spark, rows):
        counts_df = count_tokens(
            documents(spark, rows), read_tokenizer(COUNTING_TOKENIZER)
        )
        assert_rows(counts_df, [(doc_id, 0, 0) for doc_id, _ in rows])

    @pytest.mark.parametrize(
        ("part", "change"),
        [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
    )
    def test_rejects_unsupported_tokenizer(self, spark, part, change):
        spec = json.loads(read_tokenizer(COUNTING_TOKENIZER))
        spec[part] |= change
        with pytest.raises(ValueError, match="byte-level"):
            count_tokens(documents(spark, []), json.dumps(spec))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_texts(20_000)
        + [f"{c}a x{c} {c}{c}" for c in map(chr, range(0x3100))]
    )
    encoded = BatchEncoder(read_tokenizer(name)).encode(
        Ragged.of_texts(pa.array(texts)), 2
    )
    assert encoded.to_lists().to_pylist() == [
        [*ids, 2] for ids in encode_with_reference_tokenizer(name, texts)
    ]


class TestPlan:
    @given(st.lists(st.integers(1, 90), max_size=60))
    @settings(deadline=None, database=None)
    def test_packs_each_token_once_with_at_most_one_partial_sequence(self, lengths):
        plan = pack_sequences(lengths, (8, 16, 32))
        pieces = [
            piece
            for sequences in plan.values()
            for sequence in sequences
            for piece in sequence
        ]
        token_positions = sorted(
            (doc, start + n) for length, doc, start in pieces for n in range(length)
        )
        assert token_positions == [
            (doc, n) for doc, length in enumerate(lengths) for n in range(length)
        ]
        padding = [
            tier - sum(p.length for p in sequence)
            for tier in plan
            for sequence in plan[tier]
        ]
        assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1

    def test_long_sequences_are_filled_with_whole_documents_from_shorter_tiers(self):
        plan = pack_sequences([20, 7, 5, 4, 4], (8, 32))
        lengths = {
            tier: [[p.length for p in s] for s in sequences]
            for tier, sequences in plan.items()
        }
        assert lengths == {32: [[20, 7, 5]], 8: [[4, 4]]}

    def test_steps_group_sequences_of_similar_cost(self):
        low_cost = pack_sequences([2] * 8, [8])[8]
        high_cost = pack_sequences([8, 8], [8])[8]
        mixed_plan = {8: [low_cost[0], high_cost[0], low_cost[1], high_cost[1]]}
        assert list(balance_steps(mixed_plan, step_tokens=16)) == [
            (8, high_cost),
            (8, low_cost),
        ]


class TestPacking:
    def test_packs_entire_sample_with_minimal_padding(self, spark, sample_tables):
        doc_ids, texts = zip(*sample_rows(sample_tables, "documents", "doc_id", "text"))
        tokens_by_doc = {
            doc_id: [*ids, 2]
            for doc_id, ids in zip(
                doc_ids, encode_with_reference_tokenizer(PACKING_TOKENIZER, texts)
            )
        }
        pieces = packed_pieces(spark, sample_tables).collect()
        doc_offsets = Counter()
        sequence_lengths = Counter()
        for piece in sorted(pieces):
            token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
            assert (piece.start, piece.doc_tokens) == (
                doc_offsets[piece.doc_id],
                len(token_ids),
            )
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start :][: piece.length]
            )
            doc_offsets[piece.doc_id] += piece.length
        assert doc_offsets == {
            doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
        }
        for piece in sorted(pieces, key=lambda piece: piece.offset):
            assert (
                piece.offset
                == sequence_lengths[piece.sequence_id]
                <= piece.tier - piece.length
            )
            sequence_lengths[piece.sequence_id] += piece.length
        assert (
            sum(size not in (1024, 2048, 4096) for size in sequence_lengths.values())
            <= 1
        )

    @pytest.mark.usefixtures("like_a_cluster")
    def test_edge_cases_round_trip_through_sharded_packing(self, spark):
        rows = build_edge_case_corpus()
        options = {"tiers": (16, 64), "step_tokens": 256, "shard_bytes": 50_000}
        packed_df = pack_documents(
            documents(spark, rows), read_tokenizer(PACKING_TOKENIZER), 2, **options
        )
        sequences = {
            row.sequence_id: row for row in assemble_sequences(packed_df).collect()
        }
        unpacked_tokens = Counter()
        for piece in packed_df.collect():
            ids = np.frombuffer(sequences[piece.sequence_id].token_bytes, "<u4")[
                piece.offset :
            ]
            unpacked_tokens.update(
                (piece.doc_id, *entry)
                for entry in enumerate(ids[: piece.length], piece.start)
            )
        encoded = zip(
            rows,
            encode_with_reference_tokenizer(
                PACKING_TOKENIZER, [text for _, text in rows]
            ),
        )
        assert unpacked_tokens == Counter(
            (row[0], *entry) for row, ids in encoded for entry in enumerate([*ids, 2])
        )
        tiers_by_step = defaultdict(list)
        for sequence in sequences.values():
            tiers_by_step[sequence.step_id].append(sequence.tier)
        assert all(
            len(set(tiers)) == 1 and sum(tiers) <= 256
            for tiers in tiers_by_step.values()
        )

    def test_output_is_independent_of_input_order_and_partitioning(self, spark):
        rows = build_edge_case_corpus(long_words=100)
        tokenizer = read_tokenizer(PACKING_TOKENIZER)
        baseline, repartitioned = (
            collect_sorted_rows(pack_documents(docs, tokenizer, 2, shard_bytes=9000))
            for docs in (documents(spark, rows, 1), documents(spark, rows[::-1], 5))
        )
        assert baseline == repartitioned

    def test_empty_input_produces_no_pieces(self, spark):
        assert (
            pack_documents(
                documents(spark, []), read_tokenizer(PACKING_TOKENIZER), 2
            ).collect()
            == []
        )
