"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from folhinha.session import build_session
from tests.odd_tables import write_edge_case_tables

# Tests are too short to benefit from the JVM's optimizing (C2) JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(input_dir)
    return str(input_dir)


@pytest.fixture
def folder(request):
    """Return the input directory fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)
