from pathlib import Path

import pytest

from riskframe.operators import ordering
from riskframe.plans.dataset import Dataset
from riskframe.session import get_session
from tests.support import data_folder

# The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[8]",
        {
            # Keep parallelism low: on tiny tables, extra tasks and files only add overhead.
            "spark.default.parallelism": 2,
            "spark.sql.shuffle.partitions": 2,
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": False,
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data() -> str:
    """Return the path to the edge-case dataset (nulls, duplicate rows and duplicate keys), or skip if it is missing."""
    if not Path(data_folder("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return data_folder("odd")


@pytest.fixture(scope="session")
def small_features(spark, small_data) -> str:
    """Return the path to the feature table for the smallest dataset."""
    return Dataset(spark, small_data).feature_table()


@pytest.fixture
def many_ranges(monkeypatch):
    """Force multiple range partitions on tiny tables to simulate large inputs."""
    monkeypatch.setattr(
        ordering, "range_count", lambda row_count, cores: 8 if row_count else 1
    )
