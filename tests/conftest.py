from __future__ import annotations

import os
from pathlib import Path

import pytest

from comove.operators import partitioning
from comove.session import get_session
from comove.sources.landing import LandingZone
from comove.workspace import CHECKPOINT_DIR_KEY
from tests.awkward_tables import awkward_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = get_session(
        "local[*]", {**conf, CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample landing tables under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_landing(
        spark, tmp_path_factory.mktemp("awkward"), **awkward_tables()
    ).folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_landing(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_tables(), [])
    ).folder


@pytest.fixture
def awkward(spark, awkward_dir) -> LandingZone:
    return LandingZone(spark, awkward_dir)


@pytest.fixture
def all_large(monkeypatch):
    """Force the large-input code path for every stored table."""
    monkeypatch.setattr(partitioning, "LARGE_INPUT_BYTES", 0)
