"""Shared fixtures for the Spark session and test archives."""

import os

import pytest

from mastwatch.operators.skew import HOT_KEY_SETTING
from mastwatch.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import StreamHarness, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "mastwatch tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.ui.showConsoleProgress": "false",
            # An unusual UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_archive():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def small_floods(spark):
    """Lower the hot-key threshold to 12 rows so that small tables exercise the skew-handling code paths."""
    with settings(spark, {HOT_KEY_SETTING: "12"}):
        yield
