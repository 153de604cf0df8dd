"""Prepare a text corpus one step at a time, reading and writing Parquet directories.

The fit commands save a model that other commands can apply to any documents. The keep, drop and
redact commands preserve all input columns, so they can be chained.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import wraps
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import build_command_parser, execute, options
from tallyhouse.llm import (
    decontamination,
    line_dedup,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from tallyhouse.llm.model_files import Model, load_model, save_model
from tallyhouse.scratch import short_lived_steps
from tallyhouse.sinks.folders import require_path_absent, write_new


def fit_quality(spark: SparkSession, args: Namespace) -> np.ndarray:
    """Fit n-gram log ratios between trusted documents and the full corpus."""
    return quality.fit_log_ratios(
        spark.read.parquet(args.trusted), spark.read.parquet(args.docs)
    )


def fit_toxicity(spark: SparkSession, args: Namespace) -> toxicity.ToxicityModel:
    """Train a toxicity model on confirmed toxic documents and an unlabelled corpus."""
    toxic_docs = spark.read.parquet(args.toxic)
    docs = spark.read.parquet(args.docs)
    return toxicity.fit_toxicity(toxic_docs, docs, args.prior)


def fit_personal_data(spark: SparkSession, args: Namespace) -> personal_data.SpanModel:
    """Learn personal data from documents with labelled spans."""
    return personal_data.fit_span_model(spark.read.parquet(args.labelled))


def fit_secrets(spark: SparkSession, args: Namespace) -> secret_scan.SecretModel:
    """Train a secret detector on labelled findings and the common words of a corpus."""
    common_words = secret_scan.find_common_words(spark.read.parquet(args.docs))
    return secret_scan.fit_secret_model(spark.read.parquet(args.findings), common_words)


def keep_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    log_ratios = load_model(docs.sparkSession, args.model, "quality")
    return quality.keep_quality(docs, log_ratios, args.min_score)


def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute a toxicity score from 0 to 1 for each document."""
    return toxicity.score_toxicity(
        docs, load_model(docs.sparkSession, args.model, "toxicity")
    )


def redact_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with their PII type."""
    model = load_model(docs.sparkSession, args.model, "personal-data")
    return personal_data.redact_personal_data(docs, model)


def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace keys, tokens and passwords with a placeholder."""
    model = load_model(docs.sparkSession, args.model, "secrets")
    return secret_scan.redact_secrets(docs, model, args.path_column, args.min_score)


def drop_repeated_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence."""
    return line_dedup.drop_repeated_lines(docs, args.min_lines, args.min_chars)


def drop_repeated_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove long substrings that occur more than once in the corpus."""
    return substring_dedup.drop_repeated_substrings(docs, args.window_bytes)


def drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def drop_contaminated(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, args.window_words, args.min_containment
    )


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the bytes and tokens in each document."""
    return token_counts.count_tokens(docs, args.tokenizer.read_text(encoding="utf-8"))


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and write one row per training sequence."""
    tokenizer_json = args.tokenizer.read_text(encoding="utf-8")
    pieces = packing.pack_documents(
        docs, tokenizer_json, args.end_id, args.tiers, args.step_tokens
    )
    return packing.assemble_sequences(pieces)


def register(commands) -> None:
    """Add the corpus commands to a parser's subcommands."""
    _add_fit_command(commands, fit_quality, "trusted", "docs")
    parser = _add_fit_command(commands, fit_toxicity, "toxic", "docs")
    parser.add_argument(
        "--prior", type=float, required=True, help="the toxic share of the corpus"
    )
    _add_fit_command(commands, fit_personal_data, "labelled")
    _add_fit_command(commands, fit_secrets, "findings", "docs")

    _add_step_command(commands, keep_quality, "model", min_score=quality.MIN_SCORE)
    _add_step_command(commands, score_toxicity, "model")
    _add_step_command(commands, redact_personal_data, "model")
    parser = _add_step_command(
        commands, redact_secrets, "model", min_score=secret_scan.MIN_SCORE
    )
    parser.add_argument(
        "--path-column", help="the column that says where a document is from"
    )

    _add_step_command(
        commands, drop_repeated_lines, min_lines=1, min_chars=line_dedup.MIN_CHARS
    )
    _add_step_command(
        commands, drop_repeated_substrings, window_bytes=substring_dedup.WINDOW_BYTES
    )
    _add_step_command(
        commands,
        drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    _add_step_command(
        commands,
        drop_contaminated,
        "benchmark",
        window_words=decontamination.WINDOW_WORDS,
        min_containment=1.0,
    )

    _add_tokenizer_option(_add_step_command(commands, count_tokens))
    parser = _add_step_command(commands, pack, step_tokens=packing.STEP_TOKENS)
    _add_tokenizer_option(parser)
    parser.add_argument(
        "--end-id", type=int, required=True, help="the token after each document"
    )
    parser.add_argument(
        "--tiers", type=int, nargs="+", default=packing.TIERS, help="context sizes"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus command."""
    execute(build_command_parser("tallyhouse.llm", __doc__, register), argv)


def _add_fit_command(
    commands, fit: Callable[[SparkSession, Namespace], Model], *input_names: str
) -> ArgumentParser:
    """Add a command named after ``fit`` that saves the fitted model to ``--model``."""

    @wraps(fit)
    def run(spark: SparkSession, args: Namespace) -> None:
        require_path_absent(spark, args.model)
        with short_lived_steps():
            save_model(spark, args.model, fit(spark, args))

    parser = options.add_command(commands, _to_kebab_case(fit.__name__), run)
    options.add_path_options(parser, *input_names, "model")
    return parser


def _add_step_command(
    commands,
    step: Callable[[DataFrame, Namespace], DataFrame],
    *input_names: str,
    **defaults: float,
) -> ArgumentParser:
    """Add a command named after ``step`` that applies it to ``--docs`` and writes ``--output``."""

    @wraps(step)
    def run(spark: SparkSession, args: Namespace) -> None:
        require_path_absent(spark, args.output)
        docs = spark.read.parquet(args.docs)
        with short_lived_steps():
            output_df = write_new(step(docs, args), args.output)
        options.report(rows_in=docs.count(), rows_out=output_df.count())

    parser = options.add_command(commands, _to_kebab_case(step.__name__), run)
    options.add_path_options(parser, "docs", *input_names, "output")
    for name, default in defaults.items():
        flag = f"--{_to_kebab_case(name)}"
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
    return parser


def _add_tokenizer_option(parser: ArgumentParser) -> None:
    parser.add_argument("--tokenizer", type=Path, required=True, metavar="JSON_FILE")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
