"""Shared fixtures for the local Spark session and test data."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from rinkcast.session import build_session
from tests import made_up
from tests.support import LARGE_DATA_CONF, changed_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_data(tmp_path_factory) -> str:
    """Write the synthetic tables to a temporary directory and return its path."""
    return made_up.write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_slices(settings):
    """Force small tables through the large-data code paths."""
    settings(LARGE_DATA_CONF)
