"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from earshot.session import build_session
from tests import odd_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Use a non-UTC zone with daylight saving to expose results that depend on the time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("earshot-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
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
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
