"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from quantfold.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="quantfold-tests-")
    session = local_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def data_sets() -> list[str]:
    """The folders every oracle comparison runs on: sf0.01 and, when present, the odd copy."""
    root = os.environ.get("TEST_DATA_DIR", "")
    sets = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets
