"""Test the corpus pipeline, in which each stage consumes the previous stage's output."""

import json
import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.personal_data import SpanModel, redact_personal_data
from tallyhouse.llm.trees import Tree
from tallyhouse.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    write_corpus,
)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    clean_rows = [(n, generate_prose(rng, 200)) for n in range(20)] + [
        (None, generate_prose(rng, 30_000))
    ]
    long_line, question, duplicate_text = (
        generate_prose(rng, n, line_words=n) for n in (3000, 15, 40)
    )
    dropped_by_stage = {
        "quality_rules": [
            (30, generate_prose(rng, 900).replace(" ", "$$$ ")),
            *[(31, t) for t in EDGE_CASE_TEXTS],
        ],
        "line_dedup": [(40, clean_rows[0][1])],
        "simhash_near_dedup": [(51, f"{long_line} more"), (52, duplicate_text)],
        "benchmark_decontamination": [(60, f"{generate_prose(rng, 50)} {question}")],
    }
    retained_rows = [
        *clean_rows,
        (41, f"{generate_prose(rng, 40)}\n{clean_rows[1][1]}"),
        (50, long_line),
        (52, duplicate_text),
    ]
    labels = [(n, 1, None) for n in range(10)] + [
        (None, 1, 0),
        (30, None, 0),
        (0, 1, 0),
    ]
    data_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, question), (None, None)]
    )

    rows = retained_rows + sum(dropped_by_stage.values(), [])
    docs = documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        output_rows = docs.collect()
        assert docs.columns == [*CONFLICTING_COLUMNS, "doc_id", "text", "n_chars"]
        assert sorted(str(row.doc_id) for row in output_rows) == sorted(
            str(doc_id) for doc_id, _ in rows
        )
        assert all(row.n_chars == len(row.text) for row in output_rows)
    assert clean_rows[1][1] not in docs.where("doc_id = 41").first().text
    assert {
        piece.doc_id for piece in pack_stage(spark, docs, data_dir).collect()
    } == dict(retained_rows).keys()


def test_pipeline_packs_sample_into_full_sequences(spark, sample_tables, tmp_path):
    corpus_pipeline.main(["--data", sample_tables, "--output", f"{tmp_path}/pieces"])
    pieces = spark.read.parquet(f"{tmp_path}/pieces").drop("token_bytes").toPandas()
    assert 700 < pieces.doc_id.nunique() < 900
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "tier": "max"})
    assert (sequences.length != sequences.tier).sum() <= 1


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch, capsys):
    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [1, 2]:
                return docs.where("raise_error('power cut') IS NULL")
            return docs.where(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    started_stages = []
    checkpoint_dir = f"{tmp_path}/stages"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    data_dir = write_corpus(
        tmp_path, documents=[(n, "a", "en", "web", 1) for n in (1, 2, 3, 4)]
    )
    with pytest.raises(PySparkException, match="power cut"):
        corpus_pipeline.resume(spark, data_dir, checkpoint_dir)
    corpus_pipeline.main(
        ["--data", data_dir, "--output", f"{tmp_path}/out", "--stages", checkpoint_dir]
    )
    assert started_stages == [1, 2, 2, 3]
    assert [row.doc_id for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        4
    ]
    assert list(map(json.loads, capsys.readouterr().out.splitlines()))[1:3] == [
        {"stage": "without_1", "rows_in": 4, "rows_out": 3, "reused": True},
        {"stage": "without_2", "rows_in": 3, "rows_out": 2, "reused": False},
    ]
    for input_dir, conflicting_dir in [
        (f"{tmp_path}/other", checkpoint_dir),
        (data_dir, data_dir),
    ]:
        with pytest.raises(FileExistsError, match="does not hold stages"):
            corpus_pipeline.resume(spark, input_dir, conflicting_dir)


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("operator", ["decontamination", "personal data"])
def test_native_operators_run_no_python_on_executors(spark, monkeypatch, operator):
    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "id AS item_id", "concat(id, ' a@b.org') AS text"
    )
    if operator == "decontamination":
        materialize(find_contamination(docs, docs))
    else:
        materialize(
            redact_personal_data(docs, SpanModel([Tree(1.0)], 1.0, 0.0, {"email": 0.5}))
        )
    assert plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )
