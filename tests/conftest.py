"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from pitlake.operators.running import MIN_HOT_ROWS_SETTING
from pitlake.session import session_settings, start_session
from pitlake.sources.zones import Lakehouse
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")

# Tests run thousands of tiny jobs, whose runtime is dominated by code compilation and rendering query plans.
TINY_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "4",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}
# Use a time zone far from UTC, disable automatic broadcast joins, and treat all but the smallest groups as hot keys.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            **TINY_JOB_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[str]:
    """Yield the sample, edge-case or empty dataset directory. The edge-case run uses ``EDGE_CASE_SETTINGS``."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    elif request.param == "empty":
        yield write_empty_tables(tmp_path_factory.mktemp("empty"))
    else:
        with session_settings(spark, EDGE_CASE_SETTINGS):
            yield write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
