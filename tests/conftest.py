"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import collections
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("puzzle-league-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="puzzle-league-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def rows_of(df, order=None):
    """Rows as tuples, in `order` when given."""
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def _norm(value):
    if isinstance(value, float) and not math.isnan(value):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def bag(rows) -> collections.Counter:
    """Rows as a multiset, floats rounded, so results compare regardless of order."""
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)
