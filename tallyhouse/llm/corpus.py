"""Corpus table helpers and document identity conventions.

All operators follow these rules and document any additional ones:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Null and duplicate ``doc_id`` values are preserved. Documents are identified and ordered by id,
  then by a digest of the text; null ids sort last.
- Every input row produces a result row, and empty input produces an empty result.
- Extra columns are ignored, regardless of name. Functions that return the documents themselves
  pass those columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import table_path

DOC_KEY = ["doc_no", "doc_digest"]

# At eight bytes per id, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> list[Column]:
    """Build the non-null ``DOC_KEY`` columns; rows with the same id and text share a key."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc_no"),
        xxhash64(doc_id, text_or_empty()).alias("doc_digest"),
    ]


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results (one row per ``DOC_KEY``) to the documents, nested in a ``doc`` struct."""
    return lookup_join(
        docs.select(struct("*").alias("doc"), *doc_key()), results, DOC_KEY, how
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for ``ids``, using a broadcast join if they fit."""
    docs = docs.select("doc_id", "text")
    ids = ids.select("doc_id").distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        return docs.join(broadcast(ids), "doc_id", "left_semi")
    return lookup_join(docs, ids, ["doc_id"], "left_semi")


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample about ``2 * limit`` rows, or all rows if fewer, adding the row hash as ``draw``.

    The first ``limit`` rows by ``draw`` form a training sample that depends only on row content.
    Without this prefilter, Spark would first collect ``limit`` rows from every task into one.
    """
    hashed_df = df.withColumn("draw", xxhash64(*df.columns))
    return hashed_df.filter(pmod("draw", lit(max(df.count(), 1))) < 2 * limit)


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns behind an optimizer barrier, for expressions whose cost grows with the text.

    Spark may inline a plain projection into a later filter, lambda or ``explode`` and recompute it
    for every word. It never inlines across a generator, even one that yields a single row.
    """
    return df.select(inline(array(struct(*columns))))
