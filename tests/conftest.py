"""Shared fixtures for the Spark session and source data directories."""

import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from landfall.operators.lookup import BROADCAST_LIMIT_SETTING
from landfall.session import session_builder
from landfall.workspace import SHARED_FOLDER_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("landfall tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config defaults; the keys are unset on teardown."""
    overridden_keys = []

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            spark.conf.set(name, value)
            overridden_keys.append(name)

    yield set_options
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def no_broadcasts(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable broadcast joins to simulate tables that are too large to broadcast on a cluster."""
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def log_lines(caplog: pytest.LogCaptureFixture) -> Callable[[], list[str]]:
    """Return a function that lists the messages logged by the jobs so far."""
    caplog.set_level(logging.INFO, "landfall")
    return lambda: [
        msg for name, _, msg in caplog.record_tuples if name.startswith("landfall")
    ]


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_sources(
        tmp_path_factory.mktemp("odd"), **made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical, dirty and empty source datasets."""
    return request.getfixturevalue(request.param)
