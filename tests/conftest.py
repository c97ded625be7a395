"""Shared fixtures: a local session, the hand-written edge tables, and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from edge_rows import edge_tables
from tasksmith.session import build_session
from tasksmith.sources.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[*]", "tasksmith-tests", {"spark.sql.shuffle.partitions": "8",
                                                      "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def edge(spark) -> Tables:
    return edge_tables(spark)
