"""Shared Spark session and input directory fixtures."""

import os
from pathlib import Path

import pytest

from bounceback.operators.skew import MIN_SLICE_ROWS_SETTING
from bounceback.session import build_session
from tests import samples
from tests.support import settings, write_hospital_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Past this limit Spark evicts stages, even recent ones that ``count_rows_read`` needs.
            "spark.ui.retainedStages": "1000000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that keys with a few dozen rows count as hot keys."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_hospital_tables(
        tmp_path_factory.mktemp("messy"), **samples.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_hospital_tables(tmp_path_factory.mktemp("empty"))
