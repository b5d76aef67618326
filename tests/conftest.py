"""Shared fixtures: one local Spark session, table folders and a SQL engine.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from shelfscope.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="shelfscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
