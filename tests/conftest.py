"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tidemark.session import build_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    lake = str(tmp_path_factory.mktemp("lake"))
    session = build_session(
        "local[4]", 4, "tidemark-tests",
        extra={"spark.checkpoint.dir": ckpt, "tidemark.lake.root": lake,
               "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
