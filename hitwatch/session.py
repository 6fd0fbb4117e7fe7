"""SparkSession setup for the CLI and configuration helpers for caller-provided sessions."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Without this setting, Spark rejects Parquet files with nanosecond timestamps, as written by pandas.
NANOS_AS_LONG_SETTING = "spark.sql.legacy.parquet.nanosAsLong"


def build_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master, memory and partitions come from spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(NANOS_AS_LONG_SETTING, "true")
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` for unset session config keys and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for unset session config keys and unset them again on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
