"""Report queries that run the operators on a directory of tables, with hashes for full texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.corpus import filter_by_ids, read_corpus_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import SpanModel, find_personal_data
from tallyhouse.llm.quality import fit_log_ratios, judge_quality
from tallyhouse.llm.secret_scan import find_common_words, fit_secret_model, scan_secrets
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.span_candidates import KINDS
from tallyhouse.llm.spans import total_span_length
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizing import read_tokenizer
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are ``held_out`` from training.

    The labels provide the confirmed toxic documents and the class prior. Documents labelled
    non-toxic are treated as unlabelled, like all the others.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    distinct_labels = (
        train_labels.filter(col("doc_id").isNotNull())
        .select("doc_id", "toxic")
        .distinct()
    )
    prior = distinct_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    toxic_docs = filter_by_ids(docs, distinct_labels.filter("toxic = 1"))
    scored = score_toxicity(
        docs, fit_toxicity(toxic_docs, docs.filter(~_is_held_out()), prior)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ids' CRC-32."""
    pieces = pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    position_columns = ["sequence_id", "offset", "tier", "step_id"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark, and summarize the matching items."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen runs of lines removed, plus removal counts."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_runs"),
        "text",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the context length ``limit``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir))
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining content."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, similarity to those labelled high quality, and verdict."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return judge_quality(
        docs, fit_quality_ratios(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def secrets_report(
    docs: DataFrame, findings: DataFrame, path: str | None = None
) -> DataFrame:
    """Train on labelled findings, then report each document's secrets and redacted text hash."""
    scanned = scan_secrets(
        docs, fit_secret_model(findings, find_common_words(docs)), path
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        _array_size("secrets").alias("n_secrets"),
        "secrets",
        sha2(coalesce("text", lit("")), 256).alias("redacted_sha256"),
    )


def personal_data_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Report each document's base span counts by kind, base span hash and all ``spans`` as text."""
    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(docs, model).select(
        "doc_id",
        *[
            _array_size(_filter_by_kind(base_spans, kind)).alias(f"n_{kind}")
            for kind in KINDS
        ],
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def fit_quality_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit n-gram log ratios of the documents labelled ``quality = 1`` against the full corpus."""
    return fit_log_ratios(filter_by_ids(docs, labels.filter("quality = 1")), docs)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the training tokenizer."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID)


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("bigint")


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by kind and then by start."""
    ordered_spans = concat(*[_filter_by_kind(spans, kind) for kind in KINDS])
    formatted = transform(
        ordered_spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
    )
    return array_join(formatted, ",")
