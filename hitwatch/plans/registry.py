"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs.run import JobRun, finish
from hitwatch.plans import (
    bots,
    content,
    ingest,
    intervals,
    live,
    peaks,
    sessions,
    traffic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (peaks, bots, traffic, sessions, content, intervals, ingest, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> JobRun:
    """Run the named built-in query against the tables in ``data_dir``."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return finish(QUERIES[name](spark, data_dir))
