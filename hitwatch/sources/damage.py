"""Skip event files that have a valid Parquet footer but corrupt data pages.

This corruption only surfaces when a job reads the pages. Spark's ``ignoreCorruptFiles`` would keep
the rows already read and not report the file, so the job is retried with the entire source excluded.
"""

import re
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import wraps
from typing import ParamSpec, TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from hitwatch.sources import filesystem

Parameters = ParamSpec("Parameters")
Result = TypeVar("Result")

_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\.\w+\] Encountered error while reading file (\S+)\."
)

# These errors do not indicate file corruption and must fail the job.
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    r"FILE_NOT_EXIST|Permission denied|OutOfMemoryError|java\.net\.\w+Exception"
    r"|(Timeout|AccessControl|AccessDenied|BlockMissing|Interrupted|InterruptedIO)Exception"
)


@dataclass
class _RetryState:
    opened: dict[str, SparkSession] = field(default_factory=dict)
    damaged: set[str] = field(default_factory=set)


_retry_state: ContextVar[_RetryState | None] = ContextVar("attempts", default=None)


def skipping_damaged_files(
    job: Callable[Parameters, Result],
) -> Callable[Parameters, Result]:
    """Wrap ``job`` to retry whenever it fails on a corrupt source, excluding that source."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        if _retry_state.get():
            return job(*args, **kwargs)
        token = _retry_state.set(state := _RetryState())
        try:
            while True:
                try:
                    return job(*args, **kwargs)
                except (PySparkException, Py4JJavaError) as error:
                    if not (source := _find_corrupt_source(error, state)):
                        raise
                    state.damaged.add(source)
        finally:
            _retry_state.reset(token)

    return wrapper


def exclude_corrupt_sources(spark: SparkSession, sources: Iterable[str]) -> list[str]:
    """Return the ``sources`` not known to be corrupt and register them as the current job's inputs."""
    state = _retry_state.get() or _RetryState()
    remaining_sources = [source for source in sources if source not in state.damaged]
    state.opened |= dict.fromkeys(remaining_sources, spark)
    return remaining_sources


def is_damaged(spark: SparkSession, path: str) -> bool:
    """Fully scan a file or source and return whether it is corrupt. Other errors propagate."""
    try:
        spark.read.parquet(filesystem.literal(path)).write.format("noop").mode(
            "append"
        ).save()
    except (PySparkException, Py4JJavaError) as error:
        if not _parse_corrupt_file_path(error):
            raise
        return True
    return False


def _parse_corrupt_file_path(error: Exception) -> str | None:
    message = str(error)
    match = _FAILED_FILE_PATTERN.search(message)
    return (
        unquote(match[1])
        if match and not _INFRASTRUCTURE_ERROR_PATTERN.search(message)
        else None
    )


def _find_corrupt_source(error: Exception, state: _RetryState) -> str | None:
    """Return the source containing the file named in ``error``, if that file also fails in isolation."""
    if file_path := _parse_corrupt_file_path(error):
        for source, spark in state.opened.items():
            contains_file = f"{file_path}/".replace(":///", ":/", 1).startswith(
                f"{source}/"
            )
            if (
                contains_file
                and source not in state.damaged
                and is_damaged(spark, file_path)
            ):
                return source
    return None
