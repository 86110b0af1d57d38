"""Shared fixtures: one local Spark session and the test table sets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tillroll.session import build_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tillroll-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
