"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from playmart import Settings, Warehouse
from playmart.cli import QUERIES
from playmart.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import to_multiset
from tests.support.rows import write_tables
from tests.support.sessions import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Retry a failed task once, since tasks are also retried on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimizing compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/New_York",
        # Prevent workers from importing the package from the working directory, to match a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("playmart tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


def sample_tables_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house")).create_all()


@pytest.fixture
def settings(warehouse, tmp_path):
    for feed in ("log", "songs"):
        (tmp_path / feed).mkdir()
    return Settings(warehouse.location, str(tmp_path / "log"), str(tmp_path / "songs"))


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper asserting that a query on the given tables, filtered by `where`, returns exactly `rows`."""

    def assert_query_result(query, rows, where="true", **tables):
        assert to_multiset(
            QUERIES[query](spark, write_tables(tmp_path, **tables)).filter(where)
        ) == to_multiset(rows)

    return assert_query_result
