"""Spark session and sample table fixtures shared by all tests.

``TEST_DATA_DIR`` holds the sample tables, one folder per scale factor. ``TEST_SCALE`` selects one.
"""

import os
from pathlib import Path

import duckdb
import pytest

from graphlift import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Tests run thousands of tiny jobs, so reduce JIT, plan description and task overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms3g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection
