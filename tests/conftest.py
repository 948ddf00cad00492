"""Shared fixtures for the Spark session and the sample, edge-case and empty data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators.ordered import MAX_SLICE_ROWS_SETTING
from sensorloom.session import build_session, settings_applied
from sensorloom.streaming.flows import Flow
from tests.odd_data import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over all three data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Treat slices of more than three rows as oversized, so that even small inputs are split."""
    with settings_applied(spark, {MAX_SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def started_queries(monkeypatch: pytest.MonkeyPatch) -> list[StreamingQuery]:
    """Record the streaming queries that flows start, so the test can inspect their progress."""
    queries, original_start = [], Flow.start

    def start_and_record(flow: Flow, checkpoint: str) -> StreamingQuery:
        queries.append(original_start(flow, checkpoint))
        return queries[-1]

    monkeypatch.setattr(Flow, "start", start_and_record)
    return queries
