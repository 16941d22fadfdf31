"""Shared SparkSession and dataset fixtures."""

import pytest

from tablewash.operators import iteration
from tablewash.session import build_session
from tests import awkward
from tests.support import dataset, write_dataset


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["awkward", "empty", "sf0.001"])
def data_dir(request, spark, tmp_path_factory):
    """Return the path of each test dataset: handwritten edge cases, empty, and supplied data."""
    if request.param.startswith("sf"):
        return dataset(request.param)
    tables = awkward.build_tables() if request.param == "awkward" else {}
    return write_dataset(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(params=["small", "large"])
def small_and_large(request, monkeypatch):
    """Run a test twice: with defaults, and simulating skewed keys too numerous to broadcast."""
    if request.param == "large":
        monkeypatch.setattr(iteration, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(iteration, "ROWS_PER_SALT", 2)
