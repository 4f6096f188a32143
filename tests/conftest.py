"""Shared fixtures: a Spark session, the sample tables and small edge-case tables."""

import os
from pathlib import Path

import pytest

from spendsort.operators.lookup import BROADCAST_SETTING, SAMPLE_SETTING
from spendsort.session import build_session
from spendsort.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.getbasetemp()
    # Use a time zone far from UTC, with daylight saving, to expose dates that depend on the session time zone.
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def run(workspace):
    return workspace.start_run()


@pytest.fixture
def without_broadcasts(spark):
    """Treat every table as too large to broadcast."""
    overrides = {
        BROADCAST_SETTING: "-1",
        SAMPLE_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
