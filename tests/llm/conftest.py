import pytest


@pytest.fixture(scope="session")
def small(data_dir):
    """The folder of the smallest tables that hold copies, secrets and repeated lines."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    """Tables with nulls and repeated rows."""
    return f"{data_dir}/odd"
