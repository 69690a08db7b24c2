"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from reelgrove.operators import ordering
from reelgrove.operators.partitioning import BROADCAST_LIMIT_SETTING
from reelgrove.session import get_session, session_settings
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough to evaluate model quality."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits(spark):
    """Lower the broadcast and batch size limits to force the large-table code paths."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        BROADCAST_LIMIT_SETTING: "600",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture
def many_files(monkeypatch):
    """Split even small sorted outputs across multiple files to simulate a large table."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_FILE", 1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
