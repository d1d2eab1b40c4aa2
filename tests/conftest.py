"""Shared fixtures for the Spark session and test input directories."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.inputs import make_edge_case_tables, get_sample_dir, write_inputs
from tests.support.spark import create_local_session, settings
from tillhouse.runtime.paths import SharedPath
from tillhouse.sources.catalog import CatalogStore, scratch_store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession) -> Iterator[CatalogStore]:
    with scratch_store(spark) as catalog_store:
        yield catalog_store


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
