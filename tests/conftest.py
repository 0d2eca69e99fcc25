"""Fixtures shared by the tests."""

from __future__ import annotations

import pytest

from quadrat.session import build_session, temporary_settings
from quadrat.settings import BROADCAST_BYTES, CROWD_ROWS, EDGES_PER_TASK, ROWS_PER_SLICE
from tests.awkward import write_edge_case_tables

SETTINGS = {
    "spark.master": "local[4]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "4",
    # Use a time zone with DST to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    with build_session("quadrat-tests", SETTINGS) as session:
        yield session


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return the path to the smallest sample tables, extended with hand-written edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts so that small inputs exercise the salted shuffle path used for large inputs."""
    with temporary_settings(
        spark, {BROADCAST_BYTES.key: "0", ROWS_PER_SLICE.key: "20"}
    ):
        yield


@pytest.fixture
def small_crowds(spark):
    """Lower the thresholds so a few dozen rows count as dense and graphs above 100 edges need multiple tasks."""
    with temporary_settings(spark, {CROWD_ROWS.key: "24", EDGES_PER_TASK.key: "100"}):
        yield
