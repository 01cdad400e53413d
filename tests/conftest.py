"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from barloom.session import build_session
from barloom.sources.landing import Landing
from barloom.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.builders import make_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session", params=["UTC", "America/New_York", "Asia/Kathmandu"])
def zoned_spark(spark, request):
    """Return a session parametrized over three time zones, including one at UTC+05:45."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the mid-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the largest sample dataset, for models that need more training data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Return a dataset path, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "warehouse" / "landing"))


@pytest.fixture
def store(spark, warehouse):
    """Return a helper that overwrites a warehouse table with the given rows."""
    return lambda table, *rows: warehouse.replace(
        table, make_dataframe(spark, table, rows)
    )


@pytest.fixture
def land(spark, landing):
    """Return a helper that writes a feed's responses to the landing zone."""
    return lambda feed, *responses: landing.deliver(
        feed, make_dataframe(spark, feed, responses)
    )
