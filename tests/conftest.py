"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

from tillroll.session import build_session, set_checkpoint_root_if_unset


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="tillroll-tests",
                            extra={"spark.driver.memory": "8g"})
    set_checkpoint_root_if_unset(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
