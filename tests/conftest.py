import os
from pathlib import Path

import pytest

from tests import awkward_market
from tickframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone far from UTC exposes any conversion that shifts a timestamp's date.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables covering about 40 tickers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_market.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")
