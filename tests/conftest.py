"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from platewatch.operators.skew import ROWS_PER_KEY_CONF
from platewatch.session import build_session
from tests import datasets

# Use a time zone with daylight saving to expose any dependence on the session or JVM time zone.
TIME_ZONE = "Europe/Warsaw"


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once, to mimic cluster retries."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    time_zone = session._jvm.java.util.TimeZone
    time_zone.setDefault(time_zone.getTimeZone(TIME_ZONE))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def split_keys(spark):
    """Lower the skew threshold so that small tables exercise the hot-key code paths."""
    spark.conf.set(ROWS_PER_KEY_CONF, "12")
    yield
    spark.conf.unset(ROWS_PER_KEY_CONF)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample dataset and the edge-case dataset with hot-key splitting."""
    if request.param == "awkward":
        request.getfixturevalue("split_keys")
    return request.getfixturevalue(f"{request.param}_dir")
