"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.plans.warehouse import Warehouse
from blotter.runtime import (
    BROADCAST_SETTING,
    PART_BYTES_SETTING,
    TASK_ROWS_SETTING,
    build_session,
)

pytest.register_assert_rewrite("tests.compare")

# Thresholds low enough that even a few rows exceed the per-task and broadcast limits.
_LARGE_DATA_CONF = {
    BROADCAST_SETTING: "0",
    TASK_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Provide a helper that writes `name=df` arguments as tables and returns their directory."""

    def write_tables(**dfs: DataFrame) -> str:
        for name, df in dfs.items():
            df.coalesce(1).write.parquet(str(tmp_path / "inputs" / f"{name}.parquet"))
        return str(tmp_path / "inputs")

    return write_tables


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force operators to use their large-data code paths."""
    for key, value in _LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in _LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Lower the part size so that a 1 MB published table splits into dozens of key ranges."""
    spark.conf.set(PART_BYTES_SETTING, "40000")
    yield
    spark.conf.unset(PART_BYTES_SETTING)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param
