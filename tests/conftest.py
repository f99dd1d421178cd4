"""Shared Spark session for the tests.

The test data folder comes from TEST_DATA_DIR (holding sf0.001, sf0.01,
sf0.1 and odd).  The session gets its own checkpoint folder, as a cluster
would name a shared one in spark.checkpoint.dir.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="bazaarflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("bazaarflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoint"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="bazaarflow-test-")


def test_data(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
