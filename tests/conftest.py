"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import pytest

from tideline.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "tideline-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")
