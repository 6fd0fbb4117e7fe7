"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.builders import write_tables

TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST; results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(settings) -> None:
    """Force large-scale code paths on small data: no broadcasts, hot-key handling, many tasks."""
    settings(
        {
            "spark.hitwatch.broadcastBytes": 0,
            "spark.hitwatch.hotKeyRows": 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": 16_384,
        }
    )


@pytest.fixture
def fail_once(monkeypatch) -> Callable[..., None]:
    """Patch a function to raise ``OSError`` the first time its last argument contains ``when``."""

    def inject_failure(
        module, name: str, when: str = "", after_effect: bool = False
    ) -> None:
        original = getattr(module, name)

        def fail_on_match(*args):
            if when not in args[-1]:
                return original(*args)
            monkeypatch.setattr(module, name, original)
            if after_effect:
                original(*args)
            raise OSError("a failure made up for the test")

        monkeypatch.setattr(module, name, fail_on_match)

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing ten days of realistic sample traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, ties, duplicates, boundary cases and one very hot key."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
