import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from pedalcast import Forecaster, split_by_time
from pedalcast.models import examples
from pedalcast.sources.tables import read_valid_rides
from tests.samples import FAST_BOOSTING_SETTINGS, write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST gap (02:00 on 2025-03-09) within the test data's date range."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_tables_with_edge_cases(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def split(spark, medium_dir):
    return split_by_time(read_valid_rides(spark, medium_dir))


@pytest.fixture(scope="session")
def forecaster(split):
    return Forecaster.train(split.train, FAST_BOOSTING_SETTINGS)


@pytest.fixture(scope="session")
def model_dir(forecaster, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("model"))
    forecaster.save(folder)
    return folder


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides: dict):
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def task_rows(monkeypatch):
    """Return a function that reports the ``min_rows`` values used so far to size training tasks."""
    partitions_for_spy = Mock(wraps=examples.partitions_for)
    monkeypatch.setattr(examples, "partitions_for", partitions_for_spy)
    return lambda: {
        call.kwargs["min_rows"] for call in partitions_for_spy.call_args_list
    }
