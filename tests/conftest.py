"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from lurewatch import build_session
from tests.awkward import write_edge_case_tables
from tests.support import get_query_plan, planned_as_large, session_settings

# Tests run many short queries that do not benefit from the optimising JIT compiler, and Hadoop
# spawns a process for every local file they write.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-Xms2g",
    *["-Djdk.lang.Process.launchMechanism=vfork"] * (sys.platform == "linux"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the edge-case dataset and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(spark):
    """Make Spark plan a test's queries as it would for large datasets."""
    with planned_as_large(spark):
        yield


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, capsys))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
