import os

import pytest

from dropwise.session import build_session


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"
