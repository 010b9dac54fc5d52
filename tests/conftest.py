"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from airstrata.session import session_builder
from airstrata.sizing import ROWS_PER_TASK_KEY, SMALL_INPUT_BYTES_KEY
from tests.odd_fleet import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone to expose time zone dependencies."""
    session = (
        session_builder("airstrata-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting) -> None:
    """Disable automatic broadcast joins to simulate a device catalog too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def as_if_huge(setting, no_broadcast) -> None:
    """Force the large-input code paths, making high-volume ``odd_fleet`` devices hot keys."""
    setting(SMALL_INPUT_BYTES_KEY, 0)
    setting(ROWS_PER_TASK_KEY, 60)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-fleet"))
