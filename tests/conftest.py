"""Shared fixtures for the Spark session and input tables."""

import contextlib
import os
from pathlib import Path

import pytest

from airledger.session import build_session
from tests import awkward_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to catch time zone dependence. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("airledger-tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory of tables generated at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Return a directory of the smallest generated tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    awkward_rows.write_tables_with_edge_cases(test_data / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    with contextlib.ExitStack() as cleanup:

        def set_conf(settings: dict[str, object]) -> None:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
                cleanup.callback(spark.conf.unset, name)

        yield set_conf
