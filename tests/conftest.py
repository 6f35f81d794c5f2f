"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from shopquay.session import build_session
from shopquay.sources.jdbc import JdbcConfig
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.large_base_example],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shopquay tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    """Return a directory of realistic tables with a few thousand rows."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, boundary values, nulls and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database() -> JdbcConfig:
    """Return the JDBC config of an empty in-memory Derby database, which needs no server."""
    return JdbcConfig(f"jdbc:derby:memory:{uuid4().hex};create=true", connections=4)
