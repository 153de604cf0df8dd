"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

If a tokenizer never merges across a space, or between a word and its trailing punctuation, a text
can be split there into *chunks* that are encoded independently. Most chunks repeat in megabytes of
prose, so they are deduplicated and each distinct chunk is encoded once.

The library defines the pre-tokenization. Most chunks are plain words, which are pre-tokenized with
a per-letter lookup table built from the library's output; the rest go through the library itself.
``bpe`` applies the merges in both cases.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import MergeRules
from tallyhouse.llm.ragged import (
    Ragged,
    byte_classes,
    split_at_offsets,
    lengths_to_offsets,
)

_IS_BLANK = byte_classes(rb"[ \n]").astype(bool)
_IS_LETTER = byte_classes(rb"[A-Za-z]").astype(bool)
_IS_PUNCTUATION = byte_classes(rb"[!-&(-/:;?]").astype(bool)
# Leading bytes of UTF-8 whitespace characters.
_MAYBE_SPACE = byte_classes(rb"[\x00-\x20\xC2\xE1-\xE3]").astype(bool)
# Latin, Greek and Cyrillic letters are below this code point, and none combines with a neighbour.
_ALPHABETS_END = 0x500

_PROBE_TEXT = (
    "It's 12  o'clock, Mr. McGee!\nAnd (so) on: Déjà vu? Straße İki ΟΔΟΣ.\n\n  Мир \n"
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class BatchEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, adding no special tokens.

    A special token that appears in a text is encoded as a single token, matching the library's
    default. Raises ``ValueError`` if the tokenizer is not byte-level BPE, or if the ids for a probe
    text differ from the library's.
    """

    def __init__(self, tokenizer_json: str):
        self._merges = MergeRules.of(tokenizer_json)
        if self._merges is None:
            raise ValueError("only byte-level BPE tokenizers are supported")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._any_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._opens_word = ~_MAYBE_SPACE
        self._ends_word = _IS_PUNCTUATION.copy()
        self._opens_word[[special.encode()[0] for special in self._specials]] = False
        self._ends_word[list("".join(self._specials).encode())] = False
        self._is_plain, self._spellings = self._alphabet()

        probe = "  ".join([_PROBE_TEXT, *self._specials, _PROBE_TEXT])
        probe_ids = self.encode(Ragged.of_texts(pa.array([probe])), end_id=0).values[
            :-1
        ]
        if probe_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(
                "this byte-level BPE tokenizer does not encode word by word"
            )

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        token_ids, chunk_indices = self._by_chunk(texts)
        return chunk_indices.sums(token_ids.lengths[chunk_indices.values])

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        token_ids, chunk_indices = self._by_chunk(texts)
        encoded = []
        for part in chunk_indices.slices():
            tokens = token_ids.take(part.values).joined(part.offsets)
            values = np.insert(tokens.values, tokens.offsets[1:], end_id)
            encoded.append(Ragged(values, tokens.offsets + np.arange(len(tokens) + 1)))
        return _concat_ragged(encoded)

    def _by_chunk(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct chunk and the chunk indices of each text."""
        if not texts.values.size:
            return _concat_ragged([]), texts
        chunks, counts = zip(*map(self._cut, texts.slices()))
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        ids = _concat_ragged(
            [self._ids(part) for part in Ragged.of_texts(encoded.dictionary).slices()]
        )
        return ids, Ragged(
            encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts))
        )

    def _cut(self, texts: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Split texts before the space or newline preceding a word and before trailing punctuation.

        Returns the chunks and the number of chunks per text.
        """
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_BLANK.take(data[:-1]) & self._opens_word.take(data[1:])
        is_boundary[texts.offsets - 1] = False
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & self._ends_word.take(data[1:])
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return split_at_offsets(data, offsets), np.diff(
            np.searchsorted(offsets, texts.offsets)
        )

    def _ids(self, chunks: Ragged) -> Ragged:
        chars = np.minimum(
            _to_code_points([chunks.values.tobytes().decode()]).values, _ALPHABETS_END
        )
        chars = Ragged(
            chars, lengths_to_offsets(chunks.sums(chunks.values & 0xC0 != 0x80))
        )
        non_plain_counts = chars.sums(~self._is_plain[chars.values])
        is_word = non_plain_counts == (chars.values[chars.offsets[:-1]] == ord(" "))
        is_word &= non_plain_counts < chars.lengths
        words = chars.take(np.flatnonzero(is_word))
        word_ids = self._merges.apply(
            self._spellings.take(words.values).joined(words.offsets)
        )
        others = (
            split_at_offsets(chunks.values, chunks.offsets)
            .filter(~is_word)
            .cast(pa.large_string())
        )
        original_order = np.argsort(np.argsort(~is_word, kind="stable"), kind="stable")
        return _concat_ragged(
            [word_ids, self._ids_after_splitting(others.to_pylist())]
        ).take(original_order)

    def _ids_after_splitting(self, chunks: list[str]) -> Ragged:
        pretokens, offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for segment in self._any_special.split(chunk):
                if segment in self._specials:
                    # A one-character placeholder yields one token, whose id is overwritten below.
                    special_ids[len(pretokens)] = self._specials[segment]
                    pretokens.append("a")
                else:
                    pretokens += self._pretokens(segment)
            offsets.append(len(pretokens))
        ids = self._merges.apply(_to_code_points(pretokens))
        ids.values[ids.offsets[list(special_ids)]] = list(special_ids.values())
        return ids.joined(offsets)

    def _pretokens(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [pretoken for pretoken, _ in self._splitter.pre_tokenize_str(normalized)]

    def _alphabet(self) -> tuple[np.ndarray, Ragged]:
        """Build two lookup tables by code point: whether it is a letter that does not split a word,
        and its pre-tokenized form. The space maps to the form it takes before a word.
        """
        char_forms = [""] * (_ALPHABETS_END + 1)
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            word, *rest = self._pretokens(f"a{letter}a")
            char_forms[ord(letter)] = "" if rest else word[1:-1]
        is_plain = np.array(list(map(bool, char_forms)))
        char_forms[ord(" ")] = self._pretokens(" a")[-1][:-1]
        return is_plain, _to_code_points(char_forms)


def _to_code_points(texts: Sequence[str]) -> Ragged:
    values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged(values, lengths_to_offsets([len(text) for text in texts]))


def _concat_ragged(parts: list[Ragged]) -> Ragged:
    values = np.concatenate([np.zeros(0, np.uint32), *(part.values for part in parts)])
    return Ragged(
        values,
        lengths_to_offsets(np.concatenate([[], *(part.lengths for part in parts)])),
    )
