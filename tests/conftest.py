import os

import pytest

from mailsift.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="mailsift-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def tiny():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"
