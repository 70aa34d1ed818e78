"""Shared Spark session for the tests.

Data folders come from TEST_DATA_DIR (the folder holding sf0.001, sf0.01 and
sf0.1); tests that need them are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from spindlewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    s = build_session("local[8]", "spindlewise-tests", conf)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spindlewise-ckpt-"))
    if not s.conf.get("spindlewise.outputDir", None):
        s.conf.set("spindlewise.outputDir", tempfile.mkdtemp(prefix="spindlewise-out-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
