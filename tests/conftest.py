"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest

from tagtally.session import build_session
from tagtally.streaming.job import Locations
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
    }
    session = build_session("tagtally tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset of 1,000 games."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset of 10,000 games, large enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def locations(spark, tmp_path):
    return Locations(spark, str(tmp_path / "output"), str(tmp_path / "checkpoint"))
