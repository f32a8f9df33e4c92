import os

import pytest
from pyspark.sql import SparkSession

from cardsieve.session import SESSION_SETTINGS
from tests.builders import write_dirty_copy


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession configured to expose bugs that could occur on a real cluster.

    The time zone observes daylight saving, and Python workers cannot import from the working
    directory.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    """Return the path to a dataset small enough for the drift tests to use p-values."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(data, tmp_path_factory):
    """Create a shuffled copy of ``data`` with extra nulls and hot keys in a third of the rows."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_dirty_copy(data, output_dir)
    return output_dir


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
