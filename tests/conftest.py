from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from plaudit.plans import limits
from plaudit.session import build_local_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables

# Each example runs a Spark job on a full batch of rows, so shrinking is too slow to be useful.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # AQE would coalesce small tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_local_session(cores=4, options=options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables' folder {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_options(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override session options for one test and restore them afterwards."""
    original_values: dict[str, str | None] = {}

    def apply_options(options: Mapping[str, object]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_options
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_data_plans(set_options: Callable[[Mapping[str, object]], None]) -> None:
    """Lower the size thresholds so that small tables use the query plans intended for large ones."""
    set_options({limits.MAX_BROADCAST_BYTES.key: 400, limits.MAX_INLINE_ENTRIES.key: 0})
    set_options({"spark.sql.autoBroadcastJoinThreshold": -1})
