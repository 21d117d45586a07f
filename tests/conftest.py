"""Shared fixtures: one Spark session per test run and DuckDB views of the logs.

Test data lives under the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pulseboard.session import build_session
from pulseboard.sources.storage import OUTPUT_DIR_CONF

LOG_TABLES = ["feed_actions", "message_actions", "feed_dumps", "experiments"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulseboard-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="pulseboard-tests", extra={
        OUTPUT_DIR_CONF: os.path.join(scratch, "tables"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="pulseboard-case-")
