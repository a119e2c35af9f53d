"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.distributed.actions import create_local_dataframe
from riskloom.session import build_session
from riskloom.sources.workspace import Workspace
from tests.awkward_data import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many small, distinct plans, so the C2 JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose date logic that depends on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("riskloom tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Create a dataset of about 2,500 cases covering every edge case the tables allow."""
    return write_edge_case_copy(
        data_root / "sf0.01", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward_work_dir(tmp_path_factory) -> str:
    """Create a shared workspace directory so that jobs on ``awkward_dir`` reuse feature tables."""
    return str(tmp_path_factory.mktemp("awkward_work"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans by disabling AQE partition coalescing and auto-broadcast joins."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
