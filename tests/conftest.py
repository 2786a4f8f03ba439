"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from panelcast.operators.ordering import MAX_GROUP_ROWS_SETTING
from panelcast.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Tests run thousands of tiny jobs, which perform best with a small GC young generation.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """Return the small sample directory: a few hundred cities, including dirty records."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: str) -> str:
    """Return the large sample directory: a few thousand cities, enough for model training."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def slice_all_groups(configure: Callable[[str, str], None]) -> None:
    """Force small inputs through the code path for very large groups."""
    configure(MAX_GROUP_ROWS_SETTING, "1")
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "2")
