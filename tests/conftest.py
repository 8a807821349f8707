"""Shared fixtures: one SparkSession for all tests, and sources whose layers are built once."""

import os
from pathlib import Path

import pytest

from funnelwright.plans.refresh import full_refresh
from funnelwright.session import build_session
from funnelwright.sources.exports import SCHEMAS
from tests.large_tables import treated_as_large
from tests.samples import generate_edge_case_exports, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to catch results that depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_exports() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def sample_source(spark, sample_exports, tmp_path_factory) -> Path:
    """Return a folder with the sample exports and all warehouse layers."""
    folder = tmp_path_factory.mktemp("sample")
    for name in SCHEMAS:
        (folder / f"{name}.parquet").write_bytes(
            (sample_exports / f"{name}.parquet").read_bytes()
        )
    return _build_warehouse(spark, folder)


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory) -> Path:
    """Return a folder with edge-case exports (nulls, ties, duplicates) and all warehouse layers."""
    return _build_warehouse(
        spark,
        write_exports(tmp_path_factory.mktemp("odd"), **generate_edge_case_exports()),
    )


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> Path:
    """Return a folder with empty exports and all warehouse layers."""
    return _build_warehouse(spark, write_exports(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


def _build_warehouse(spark, folder: Path) -> Path:
    full_refresh(spark, folder, folder)
    return folder
