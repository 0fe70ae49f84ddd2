from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterhouse import Warehouse, build_session
from tests.snapshots import write_edge_case_snapshot


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--snapshot",
        help="run the snapshot tests on this folder of TEST_DATA_DIR instead of the smallest one plus awkward rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time, which must never affect results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    prefix = f"test_{abs(hash(tmp_path))}_"
    return Warehouse(spark, str(tmp_path / "the warehouse"), prefix)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the snapshot directory used for end-to-end query tests."""
    if snapshot_name := request.config.getoption("--snapshot", None):
        return str(data_root / snapshot_name)
    return write_edge_case_snapshot(
        data_root / "sf0.001", tmp_path_factory.mktemp("snapshot")
    )


@pytest.fixture(scope="session")
def training_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Return the directory of a snapshot large enough to measure model accuracy."""
    return str(data_root / (request.config.getoption("--snapshot", None) or "sf0.01"))
