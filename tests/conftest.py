from __future__ import annotations

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sinks.quarantine import Quarantine
from tests import running, shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Use a time zone with daylight saving time to expose unintended timestamp conversions.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.checkpoint.dir", str(temp_dir))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(running.setting(spark, key, value))


@pytest.fixture
def like_a_cluster(spark):
    with running.as_if_large(spark):
        yield


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, f"{tmp_path}/quarantine")


@pytest.fixture(scope="session")
def sample_tables(tmp_path_factory):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    return shops.split_stream_tables(data_dir, tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = shops.write_tables(
        tmp_path_factory.mktemp("odd"), **shops.generate_edge_case_tables()
    )
    return shops.split_stream_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return shops.write_tables(tmp_path_factory.mktemp("empty"))
