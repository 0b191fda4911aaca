"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger import defaults
from skyledger.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def sample_defaults() -> Iterator[None]:
    """Default jobs to the last date in the sample data, and single-user reports to a sample subscriber."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(defaults.DAY_ENV_VAR, "2024-01-20")
        patch.setenv(defaults.USER_ENV_VAR, "Orlivane")
        patch.setenv(defaults.COUNTRY_ENV_VAR, "Varn Oshel")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a large, fractional-hour UTC offset. Results must not depend on its time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample tables. Dependent tests are skipped if `TEST_DATA_DIR` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables consisting mostly of ties, nulls, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Path to a per-test output directory."""
    return str(tmp_path / "out")
