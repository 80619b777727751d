from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthlake.session import build_session
from hearthlake.storage import scratch
from tests.large_plans import plans_for_large_data
from tests.made_up import EdgeCaseData, write_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so compilation and memory allocation dominate its runtime.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hearthlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    scratch.cleanup_scratch_dir(session)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables at scale factor 0.01."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Directory of the sample tables at scale factor 0.1."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of synthetic edge-case tables, each split across several files."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), parts=3, **EdgeCaseData(seed=1).tables()
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Apply `plans_for_large_data` for the duration of one test."""
    with plans_for_large_data(spark):
        yield
