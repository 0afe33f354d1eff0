"""Fixtures for a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from boardwatch import build_session
from tests import messy_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, whose overhead outweighs its benefit on tiny inputs.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("messy")
    messy_data.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
