"""Shared fixtures: a local Spark session and the folder of sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from geocount.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sample table folders sf0.001, sf0.01 and sf0.1."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "geocount.output.dir": os.path.join(scratch, "tables"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(rows) -> list[tuple]:
    """Rows as sorted, comparable tuples (floats rounded, timestamps in naive UTC)."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
