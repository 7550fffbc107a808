import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import build_session
from fleetgauge.sources.store import Store
from tests.support import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Tests that count rows read need stage metrics retained for several streams at once.
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "20000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset with daylight saving exposes results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet() -> Landing:
    """A month of telemetry from thirty servers."""
    return Landing(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_fleet() -> Landing:
    return Landing(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def landing(tmp_path: Path) -> Landing:
    """Empty landing tables for a test to populate with its own rows."""
    return Landing.empty(tmp_path / "landed")


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.scratch(spark)
