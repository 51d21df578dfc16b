import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shortfall.session import build_session, overriding, single_machine_settings
from tests.builders import make_edge_case_tables, make_example_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = single_machine_settings(os.cpu_count(), memory_gb=6)
    overrides = {"spark.sql.shuffle.partitions": "8", "spark.log.level": "OFF"}
    return build_session("shortfall tests", settings | overrides)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overriding(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable auto-broadcast joins and partition coalescing to mimic large-table query plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def _sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), make_example_tables())
