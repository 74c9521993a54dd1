"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwatch.runtime import session
from shelfwatch.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import read_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = session("shelfwatch-tests", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    sample_tables = read_tables(data_root / "sf0.001")
    edge_case_tables = awkward.tables()
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        **{name: sample_tables[name] + edge_case_tables[name] for name in sample_tables}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[int]:
    """Disable automatic broadcast joins and shuffle partition coalescing to get large-table query plans."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield 32
    for name, value in original_settings.items():
        spark.conf.set(name, value)
