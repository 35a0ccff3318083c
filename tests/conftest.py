"""Shared fixtures: one local Spark session and the feed folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession  # noqa: E402

from tests.compare import duck_rows  # noqa: E402


def _data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """The smallest feed folder."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Feeds with NULLs, repeated rows and repeated keys, if present."""
    p = data_dir / "odd"
    if not p.exists():
        p = data_dir.parent / "odd"
    if not p.exists():
        pytest.skip("no odd-rows feed folder")
    return str(p)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fareline-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fareline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/spark-warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    return duck_rows
