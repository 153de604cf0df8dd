"""Check that every job with an SQL definition returns exactly the same rows as that query."""

from functools import partial

import pytest

from tallyhouse.catalog import table_jobs
from tallyhouse.definitions import get_sql_definition
from tests.checking import assert_same_rows, compute_expected_result
from tests.running import as_if_large, run_checks_concurrently

JOBS = table_jobs()
# Streaming jobs take the longest, so start them first.
JOB_NAMES = sorted(JOBS, key=lambda name: not name.startswith("stream_"))
JOBS_WITH_DEFINITIONS = [name for name in JOB_NAMES if get_sql_definition(JOBS[name])]


def assert_as_defined(spark, tables, name):
    assert_same_rows(
        JOBS[name](spark, tables), compute_expected_result(JOBS[name], tables)
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_tables):
    return run_checks_concurrently(
        request, partial(assert_as_defined, spark, sample_tables)
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_tables):
    with as_if_large(spark):
        return run_checks_concurrently(
            request, partial(assert_as_defined, spark, odd_tables)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    def check_job(name):
        if name in JOBS_WITH_DEFINITIONS:
            assert_as_defined(spark, empty_tables, name)
        else:
            assert JOBS[name](spark, empty_tables).collect() == []

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_edge_cases_across_partitions(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
