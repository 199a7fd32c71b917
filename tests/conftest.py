"""Shared fixtures for the Spark session, sample data and size limit overrides."""

import os
from pathlib import Path

import pytest

from tests.support.frames import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def limits(spark):
    """Override size limits for one test, so small inputs exercise the plans for large data."""
    overridden_settings = []

    def set_limits(overrides):
        for limit, value in overrides.items():
            overridden_settings.append(limit.setting)
            spark.conf.set(limit.setting, value)

    yield set_limits
    for setting in overridden_settings:
        spark.conf.unset(setting)
