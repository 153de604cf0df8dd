"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py --data TABLES --output FOLDER [--stages FOLDER]

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Each
operator documents how it handles nulls, ties, duplicate rows and extra columns. Empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.cli.options import report
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.quality import keep_quality
from tallyhouse.llm.queries import pack_for_training, fit_quality_ratios
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.locations import Location
from tallyhouse.scratch import materialize_and_clean_up, short_lived_steps
from tallyhouse.sinks.folders import appearing_whole, require_path_absent, write_new

_SOURCE_MARKER_FILE = "source.txt"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or unlike those labelled as good."""
    return keep_quality(
        docs, fit_quality_ratios(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows. Return one row per chunk with its tokens, sequence and step."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint the output of each filter stage in ``folder``.

    Checkpointed stages are skipped, so a failed run resumes where it stopped. Input and output row
    counts are printed per stage. A checkpoint directory created from another source is rejected.
    In-place changes to the source tables are not detected and require a new directory.
    """
    _ensure_checkpoint_dir(Location(spark, folder), Location(spark, sf_dir).full_path())
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, start=1):
        checkpoint = Location(spark, folder) / f"{stage_number}-{name}"
        if not (reused := checkpoint.exists()):
            with short_lived_steps():
                write_new(stage(spark, docs, sf_dir), checkpoint.path)
        input_df = docs
        docs = spark.read.parquet(checkpoint.path)
        report(
            stage=name, rows_in=input_df.count(), rows_out=docs.count(), reused=reused
        )
    return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the packed chunks to a new directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument(
        "--stages", metavar="FOLDER", help="keep each stage here, and resume"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    require_path_absent(spark, args.output)
    packed_df = (
        resume(spark, args.data, args.stages) if args.stages else run(spark, args.data)
    )
    report(pieces=write_new(packed_df, args.output).count())


def _ensure_checkpoint_dir(folder: Location, source_path: str) -> None:
    """Create the checkpoint directory with a source marker, or validate the existing marker."""
    if not folder.exists():
        with appearing_whole(folder.spark, folder.path) as staging_path:
            (Location(folder.spark, staging_path) / _SOURCE_MARKER_FILE).write_text(
                source_path
            )
    marker = folder / _SOURCE_MARKER_FILE
    if not marker.exists() or marker.read_text() != source_path:
        raise FileExistsError(
            f"{folder.path} exists, and does not hold stages of {source_path}"
        )


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[tuple]) -> DataFrame:
    """Run the stages in order, deleting each intermediate result once the next is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    return materialize_and_clean_up(
        lambda: stage(spark, _run_stages(spark, sf_dir, upstream), sf_dir)
    )


if __name__ == "__main__":
    main()
