"""Shared Spark session and dataset fixtures."""

import os

import pytest

from hcplens.session import build_session
from tests.odd_market import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The tests run the same plans on many tiny inputs, so cache and reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce tiny inputs into one partition and hide boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone, so use one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small dataset with many nulls, duplicates, ties and rows on window boundaries."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
