"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_data_folder
from tillroll import settings

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # The suite runs thousands of tiny jobs, so compilation dominates the run time.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its directory."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_shortcuts(configure) -> None:
    """Disable broadcasting and inlining so small inputs exercise the large-data code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_BYTES.key, -1)
    configure(settings.INLINE_BYTES.key, -1)


@pytest.fixture(params=["small", "large"])
def either_way(request) -> None:
    """Run a test both with and without the small-data optimizations."""
    if request.param == "large":
        request.getfixturevalue("no_shortcuts")
