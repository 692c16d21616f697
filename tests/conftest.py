"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tallyspark.session import local_session
    return local_session(cores=8, shuffle_partitions=8, app="tallyspark-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
