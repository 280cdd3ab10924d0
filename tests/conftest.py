"""Shared fixtures: the Spark session, sample data, and settings that force skew handling."""

import os
from pathlib import Path

import pytest

from reelkin import settings
from reelkin.session import build_session
from tests import odd_tables
from tests.helpers import write_snapshot


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of a snapshot large enough for movies to exceed the rater sample size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small edge-case snapshot with nulls, duplicates, ties and extreme values."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture
def tight_limits(spark):
    """Lower the hot-key threshold to 16 rows and disable automatic broadcast joins."""
    overrides = {
        settings.MAX_GROUP_ROWS: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.session_settings(spark, overrides):
        yield


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request):
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")
