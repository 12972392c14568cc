"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sextant.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="sextant-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        # The checkpoint folder is a static setting: give the session one at start-up.
        session.stop()
        session = build_session("local[8]", app_name="sextant-tests", shuffle_partitions=8,
                                conf={"spark.checkpoint.dir":
                                      tempfile.mkdtemp(prefix="sextant-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(params=["sf0.01", "odd"])
def any_data(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
