"""End-to-end tests for the corpus CLI. All texts, keys and addresses are synthetic."""

import json
import os
import random

import pytest

from tallyhouse.llm.cli import main
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    assert_documents,
    assert_rows,
    documents,
    generate_prose,
)
from tests.shops import create_df

FIRST, SECOND, THIRD = (
    generate_prose(random.Random(seed), 60, line_words=60) for seed in range(3)
)


@pytest.fixture
def stored(tmp_path):
    """Provide a helper that writes a DataFrame to Parquet and returns its path."""

    def write_parquet(name, df):
        df.write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_parquet


@pytest.fixture
def model(tmp_path):
    return f"{tmp_path}/model"


@pytest.fixture
def step(spark, tmp_path, stored):
    """Provide a helper that runs a command on (doc_id, text) pairs and returns its output."""

    def run_command(command, rows, *args):
        docs_path = stored("docs", documents(spark, rows, partitions=1))
        main([command, "--docs", docs_path, "--output", f"{tmp_path}/out", *args])
        return spark.read.parquet(f"{tmp_path}/out")

    return run_command


def test_quality_model_filters_unseen_documents(spark, stored, model, step):
    rng = random.Random(1)
    high_quality = [(n, generate_prose(rng, 300)) for n in range(30)]
    low_quality = [
        (n + 30, generate_prose(rng, 300).upper().replace(" ", "!! "))
        for n in range(10)
    ]
    trusted_path = stored("trusted", documents(spark, high_quality[1:]))
    corpus_path = stored("corpus", documents(spark, high_quality[1:] + low_quality[1:]))
    main(
        [
            "fit-quality",
            "--trusted",
            trusted_path,
            "--docs",
            corpus_path,
            "--model",
            model,
        ]
    )
    assert_documents(
        step("keep-quality", [high_quality[0], low_quality[0]], "--model", model),
        [high_quality[0]],
    )


def test_toxicity_model_scores_unseen_documents(spark, stored, model, step):
    rng = random.Random(2)
    toxic_rows = [(n, f"{generate_prose(rng, 40)} Blorfhead!") for n in range(50)]
    clean_rows = [(n + 50, generate_prose(rng, 40)) for n in range(200)]
    toxic_path = stored("toxic", documents(spark, toxic_rows[1:20]))
    corpus_path = stored("corpus", documents(spark, toxic_rows[1:] + clean_rows[1:]))
    main(
        [
            "fit-toxicity",
            "--toxic",
            toxic_path,
            "--docs",
            corpus_path,
            "--prior=0.2",
            "--model",
            model,
        ]
    )
    scored_df = step("score-toxicity", [toxic_rows[0], clean_rows[0]], "--model", model)
    assert_rows(scored_df.drop("score"), [(0, 1), (50, 0)])


def test_redacts_secrets_with_saved_model(spark, stored, model, step):
    keys = [random.Random(seed).randbytes(16).hex() for seed in range(41)]
    findings = [("", "token = ", key, "", True) for key in keys[1:]]
    findings += [("", "sha = ", key, "", False) for key in keys[1:]]
    schema = "path string, before string, value string, after string, is_secret boolean"
    findings_path = stored("findings", create_df(spark, schema, findings))
    corpus_path = stored("corpus", documents(spark, [(1, FIRST)]))
    main(
        [
            "fit-secrets",
            "--findings",
            findings_path,
            "--docs",
            corpus_path,
            "--model",
            model,
        ]
    )
    rows = [(1, f"token = {keys[0]}"), (2, f"sha = {keys[0]}"), (3, None)]
    redacted_df = step("redact-secrets", rows, "--model", model)
    assert_documents(redacted_df, [(1, "token = [SECRET]"), *rows[1:]])


def test_redacts_pii_with_saved_model(spark, stored, model, step):
    phone_spans = [{"kind": "phone", "start": 5, "end": 13}]
    rows = [(n, f"call 555-{n}", phone_spans) for n in range(1000, 1050)]
    rows += [(n, f"order 555-{n}", []) for n in range(1000, 1050)]
    schema = "doc_id bigint, text string, spans array<struct<kind string, start int, end int>>"
    labelled_path = stored("labelled", spark.createDataFrame(rows, schema))
    main(["fit-personal-data", "--labelled", labelled_path, "--model", model])
    text = "call 555-0199 about order 555-0123 or ann@example.org"
    redacted_df = step("redact-personal-data", [(1, text)], "--model", model)
    assert_documents(redacted_df, [(1, "call [PHONE] about order 555-0123 or [EMAIL]")])


def test_drops_near_duplicates_and_refuses_to_overwrite_output(step, tmp_path, capsys):
    rows = [(1, FIRST), (2, SECOND), (3, FIRST.replace(" ", "  "))]
    assert_documents(step("drop-near-duplicates", rows), rows[:2])
    assert json.loads(capsys.readouterr().out) == {"rows_in": 3, "rows_out": 2}
    with pytest.raises(FileExistsError):
        main(
            ["drop-near-duplicates", "--docs", "unread", "--output", f"{tmp_path}/out"]
        )


def test_drops_repeated_lines_at_min_chars_threshold(step):
    deduped_df = step(
        "drop-repeated-lines", [(1, "Yes."), (2, "No.\nYes.")], "--min-chars=4"
    )
    assert_documents(deduped_df, [(1, "Yes."), (2, "No.")])


def test_drops_repeated_substrings_without_splitting_multibyte_characters(step):
    # In UTF-8, the characters before the passage share trailing bytes, and those after it share
    # leading bytes.
    overlapping_rows = [
        (1, f"a\U0001f600{FIRST}\U0001f600b"),
        (2, f"c\U0005f600{FIRST}\U0001f601d"),
    ]
    unchanged_rows = [(3, SECOND), (None, None), (4, "")]
    deduped_df = step(
        "drop-repeated-substrings",
        [*overlapping_rows, *unchanged_rows, *[(5, THIRD)] * 2],
    )
    assert_documents(deduped_df, [(1, "ab"), (2, "cd"), *unchanged_rows])


def test_drops_contaminated_documents(spark, stored, step):
    benchmark_path = stored(
        "items",
        create_df(spark, CORPUS_SCHEMAS["benchmark"], [(1, "one two three four")]),
    )
    rows = [(1, FIRST), (2, "Two, three, four!")]
    clean_df = step(
        "drop-contaminated", rows, "--benchmark", benchmark_path, "--window-words=3"
    )
    assert_documents(clean_df, rows[:1])


def test_counts_tokens(step):
    tokenizer_arg = f"--tokenizer={os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    assert_rows(step("count-tokens", [(1, "Hello world")], tokenizer_arg), [(1, 11, 2)])


def test_packs_documents_into_configured_tiers(step):
    tokenizer_arg = f"--tokenizer={os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = [(1, "a b c d e"), (2, "f"), (3, "g h i")]
    sequences_df = step("pack", rows, tokenizer_arg, "--end-id=2", "--tiers", "4", "8")
    assert_rows(sequences_df.select("tier", "piece_lengths"), [(8, [6, 2]), (4, [4])])
