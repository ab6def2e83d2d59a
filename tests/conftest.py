"""Shared fixtures: a Spark session, sample tables, and small generated edge-case tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.settings import HOT_KEY_ROWS
from shelfcast.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset with daylight saving to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: shuffle joins, salting and many partitions."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS: "10",
    }
    with settings(spark, large_table_conf):
        yield
