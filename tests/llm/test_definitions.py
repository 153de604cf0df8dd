"""Test the reports that can be expressed in SQL against their SQL definitions in DuckDB."""

import pytest

from tallyhouse.llm.queries import benchmark_overlap, repeated_substrings
from tests.checking import assert_same_rows, compute_expected_result
from tests.llm.corpora import build_edge_case_corpus, write_corpus


@pytest.fixture(scope="module")
def odd_texts(tmp_path_factory):
    rows = build_edge_case_corpus(long_words=500)
    items = [
        (10, rows[12][1]),
        (9, rows[12][1]),
        (3, "ONE, two"),
        (None, "ha"),
        (4, None),
    ]
    docs = [(*row, None, None, None) for row in rows]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=items
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_texts"])
@pytest.mark.parametrize("job", [benchmark_overlap, repeated_substrings])
def test_report_matches_sql_definition(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), compute_expected_result(job, data_dir))
