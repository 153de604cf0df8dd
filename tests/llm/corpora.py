"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.shops import create_arrow_table, create_df

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_no",
    "doc_digest",
    "words",
    "start",
    "size",
    "score",
    "kept",
    "spans",
    "runs",
    "removed",
    "root",
    "shard",
    "fingerprint",
    "kind",
    "pattern",
    "n_words",
    "_salt",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One two\tTHREE",
    "a\x00b \x1c c\x85d\u00a0e\u2003f\x0bg\x0ch\r\n",
    "ÀÉ İstanbul ΟΔΟΣ straße \u212a e\u0301 \ufeff 首页 \U0001f600\U0001f600",
    "it's <|endoftext|>  <|startoftext|>they'LL  \n <|endoftext|> 1234567 \u00a0 x",
    "ha " * 400,
    "x" * 3000,
]


def generate_prose(rng: random.Random, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random pseudo-words, ending each line with a full stop."""
    syllables = [
        "an",
        "be",
        "co",
        "der",
        "el",
        "fu",
        "ing",
        "lo",
        "mé",
        "ne",
        "ra",
        "st",
        "ti",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = [
        " ".join(words[pos : pos + line_words]) for pos in range(0, n_words, line_words)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def build_edge_case_corpus(long_words: int = 60_000) -> list[tuple]:
    """Build (doc_id, text) rows that cover edge cases.

    Includes unusual and duplicate texts, shared passages, a very long text, null IDs, and
    duplicate IDs and rows.
    """
    rng = random.Random(0)
    base_texts = [generate_prose(rng, rng.randint(20, 150)) for _ in range(12)]
    passage = generate_prose(rng, 60)
    overlapping_texts = [
        f"{generate_prose(rng, 24)}\n{passage}\n{generate_prose(rng, 12)}"
        for _ in range(3)
    ]
    long_text = f"{generate_prose(rng, long_words)}\n{passage}"
    near_duplicate = base_texts[1].replace(" ", " extra ", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *base_texts,
        *overlapping_texts,
        base_texts[0],
        base_texts[0].upper(),
        near_duplicate,
        long_text,
    ]
    rows = list(enumerate(texts, start=-3))
    extra_texts = [generate_prose(rng, 50) for _ in range(3)]
    return [
        *rows,
        (None, extra_texts[0]),
        (None, base_texts[2]),
        (None, None),
        (7, extra_texts[1]),
        *[(99, extra_texts[2])] * 2,
    ]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, adding all of ``CONFLICTING_COLUMNS``."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).repartition(
        partitions
    )
    return docs_df.select(
        *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS], "*"
    )


def write_corpus(output_dir, **rows_by_table) -> str:
    """Write the three corpus tables to a directory; omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(actual_df: DataFrame, expected) -> None:
    """Assert that the rows match, including duplicate counts, in any order."""
    actual_counts = Counter(map(_to_hashable, actual_df.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), str((actual_counts - expected_counts, expected_counts - actual_counts))[:1500]


def assert_documents(actual_df: DataFrame, expected) -> None:
    """Assert that the (doc_id, text) rows match and the conflicting columns are unchanged."""
    assert actual_df.columns == [*CONFLICTING_COLUMNS, "doc_id", "text"]
    assert_rows(
        actual_df, [(*["mine"] * len(CONFLICTING_COLUMNS), *row) for row in expected]
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
