"""Shared fixtures: a local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedlens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="feedlens-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    warehouse = os.path.join(scratch, "warehouse")
    spark = build_session("local[4]", "feedlens-tests", 4, {
        "spark.sql.warehouse.dir": warehouse,
        "spark.driver.memory": "4g",
    })
    # Tests set their own checkpoint folder; jobs read it from the session.
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield spark
    spark.stop()
