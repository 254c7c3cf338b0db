import os

import pytest

from tablewright.session import builder


@pytest.fixture(scope="session")
def spark():
    s = builder("tablewright-tests", cores="4", partitions=4).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
