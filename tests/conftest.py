"""Shared fixture: one local Spark session for the tests.

The folder holding the sf0.001 / sf0.01 / sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from comparisons import data_root
from stagecraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("stagecraft-tests", master="local[4]",
                            extra_conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="stagecraft-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
