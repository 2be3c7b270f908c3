import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from bizgleaner.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session(master="local[*]", shuffle_partitions=8, checkpoint_dir=scratch + "/shared")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
