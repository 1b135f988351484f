"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import TINY_LIMITS, configured, make_stream_job
from tilltape.session import get_or_create_session
from tilltape.streaming.job import StreamJob
from tilltape.workspace import SHARED_FOLDER_SETTING

# Results must not depend on the session time zone or the locale. In Turkish, "I" does not lowercase to "i".
NON_UTC_TIME_ZONE = "America/New_York"
TURKISH_LOCALE_OPTIONS = "-Duser.language=tr -Duser.country=TR"

# Test time is dominated by query planning rather than execution, so the optimizing JIT compiler is not worth its cost.
FAST_STARTUP_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": NON_UTC_TIME_ZONE,
        "spark.driver.extraJavaOptions": f"{TURKISH_LOCALE_OPTIONS} {FAST_STARTUP_OPTIONS}",
    }
    with get_or_create_session("local[*]", overrides) as session:
        session.sparkContext.setLogLevel("OFF")
        if not session.conf.get(SHARED_FOLDER_SETTING, None):
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("shared"))
            )
        yield session


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset large enough to train models on."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Force every operator onto its code path for very large or skewed input."""
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with default and tiny limits to cover both code paths."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def job(spark: SparkSession, tmp_path) -> StreamJob:
    """Return a streaming job over an initially empty log that the test appends to."""
    return make_stream_job(spark, tmp_path)
