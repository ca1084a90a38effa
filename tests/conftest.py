"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landledger.plans.build import build, inputs_from_sources
from landledger.session import SESSION_SETTINGS
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Warehouse
from tests import worked_example
from tests.awkward import write_edge_case_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return worked_example.write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def example_inputs(spark, example_dir):
    return inputs_from_sources(SourceTables(spark, example_dir))


@pytest.fixture(scope="session")
def example_warehouse(spark, example_inputs):
    """Build the worked example's warehouse once per session. Tests must not modify it."""
    shared_warehouse = Warehouse.scratch(spark, "example")
    build(example_inputs, shared_warehouse, worked_example.STUDY)
    return shared_warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
