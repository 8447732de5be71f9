import os

import pytest

from laneway.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "laneway-tests", **{"spark__sql__shuffle__partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
