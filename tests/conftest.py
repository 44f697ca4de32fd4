"""Shared fixtures for the Spark session and the test data folders."""

import os

import pytest

from ebbmark.operators.skew.groups import MAX_GROUP_ROWS_SETTING
from ebbmark.schemas import SCHEMAS_BY_TABLE
from ebbmark.session import build_session
from ebbmark.sources.data_folder import DataFolder
from ebbmark.warehouse.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import setting, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # A large UTC offset and daylight saving time expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Return a function that opens the sample tables for a scale factor, such as 'sf0.01'."""
    return lambda scale: DataFolder(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return DataFolder(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return DataFolder(
        spark,
        write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS_BY_TABLE, ())
        ),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hot_groups():
    """Lower the skew threshold so that any group of more than four rows is too large for a single task."""
    with setting(MAX_GROUP_ROWS_SETTING, "4"):
        yield
