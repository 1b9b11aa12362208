"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rewardlens.session import build_session
from rewardlens.sources.bronze import RAW_COLUMNS


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", "rewardlens-tests", 8,
        {"spark.checkpoint.dir": checkpoints, "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture
def write_extracts(spark, tmp_path):
    """A function that writes the seven extracts from dicts per table; values left out are null."""
    def write(**rows) -> str:
        for name, columns in RAW_COLUMNS.items():
            found = [(*[row.get(c) for c in columns], k) for k, row in enumerate(rows.get(name, []))]
            schema = ", ".join(f"{c} string" for c in columns) + ", line_no long"
            spark.createDataFrame(found, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
