"""Shared Spark session and table locations for the test suite."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("changefeed-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf_small() -> str:
    """The smallest scale of the input tables."""
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    """The middle scale of the input tables."""
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = _data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-row tables next to the scale folders")
    return str(path)


@pytest.fixture()
def scratch(spark):
    """A fresh folder for tables written by one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
