"""Shared fixtures: a local Spark session and the test-data folders.

Test data lives under the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01, sf0.1 and odd); tests that need it are
skipped when the variable is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="linetally-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="linetally-case-")


def lines_df(spark, rows, file_path="input/part-0000.txt"):
    """A line table from a list of line strings (offsets are made up, increasing)."""
    data = []
    offset = 0
    for line in rows:
        data.append((file_path, offset, line))
        offset += len((line or "").encode("utf-8")) + 1
    return spark.createDataFrame(data, "file_path string, byte_offset bigint, line string")
