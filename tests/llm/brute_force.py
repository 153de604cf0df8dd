"""Brute-force reference implementations of the exact operators, in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

from xxhash import xxh64_intdigest

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256_hex(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size: int) -> list:
    return [items[pos : pos + size] for pos in range(len(items) - size + 1)]


def positions_to_spans(positions) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda entry: entry[1] - entry[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in runs)]


def compute_quality_metrics(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    starts = [
        pos for pos, ngram in enumerate(windows(words, 5)) if ngram_counts[ngram] > 1
    ]
    n_repeated = len({pos + offset for pos in starts for offset in range(5)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def fingerprint(text: str | None, size: int = 4) -> int:
    words = split_words(ascii_lower(text))
    shingles = windows(words, min(size, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance: int) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component under a Hamming distance threshold."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def expected_simhash_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints([value for _, value in fingerprints], 4)
    ids_by_cluster = defaultdict(list)
    for doc_id, value in fingerprints:
        ids_by_cluster[clusters[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids_by_cluster[clusters[value]], default=None))
        for doc_id, value in fingerprints
    ]


def expected_contamination_rows(rows, items, size: int = 10) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in windows(words, min(size, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (pos, ngram)
            for n in sizes
            for pos, ngram in enumerate(windows(words, n))
            if ngram in ngram_index
        ]
        positions = sorted(
            {pos + offset for pos, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = {
            str(item)
            for _, ngram in matches
            for item in ngram_index[ngram]
            if item is not None
        }
        results.append((doc_id, len(words), positions, sorted(item_ids)))
    return results


def expected_substring_dedup_rows(rows, size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        window for _, data in encoded_docs for window in windows(data, size)
    )
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for pos, window in enumerate(windows(data, size)):
            if window_counts[window] > 1:
                removal_mask[pos : pos + size] = b"\1" * size
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"\1+", removal_mask)],
                deduped_bytes,
            )
        )
    return results


def expected_line_dedup_rows(rows, min_lines: int, min_chars: int) -> list[tuple]:
    """Compute the expected line deduplication output. ``rows`` must be in corpus order."""
    occurrences, results = defaultdict(list), {}
    for doc_id, text in dict.fromkeys(rows):
        lines, removed_positions = (text or "").split("\n"), set()
        for pos, line in enumerate(lines):
            match_length = max(
                (
                    _common_prefix_length(lines[pos:], other[start:])
                    for other, start in occurrences[line]
                ),
                default=0,
            )
            n_chars = sum(len(line.strip()) for line in lines[pos : pos + match_length])
            if text and match_length >= min_lines and n_chars >= min_chars:
                removed_positions.update(range(pos, pos + match_length))
            occurrences[line].append((lines, pos))
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            positions_to_spans(removed_positions),
            text and deduped_text,
        )
    return [results[row] for row in rows]


def find_regex_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def _common_prefix_length(left: list, right: list) -> int:
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
