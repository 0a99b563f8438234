"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.schemas import SCHEMAS
from tests.messy_data import generate_messy_tables
from tests.support import append_parquet_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Results must not depend on the session time zone, so test with one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder of realistic sample tables, which have tens of thousands of rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[tuple]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(
    tmp_path_factory: pytest.TempPathFactory, messy: dict[str, list[tuple]]
) -> str:
    return append_parquet_files(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
