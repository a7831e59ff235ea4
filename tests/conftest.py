"""Shared fixtures: a single Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from lossrun.operators.star import Star
from lossrun.session import build_session
from tests import awkward_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


def _sample_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test tables are tiny, so favour fast JIT compilation over optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to the smallest sample portfolio."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def training_folder() -> str:
    """Path to a sample portfolio large enough for model training."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, hot keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Path to a dataset with populated dimensions and all other tables empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_star(spark, awkward_folder) -> Star:
    return Star.open(spark, awkward_folder)
