"""Materialize intermediate tables in shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hitwatch.session import is_local
from hitwatch.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session that names none falls back to a temporary folder of this machine.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitwatch-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    return filesystem.make_scratch_folder(spark, parent)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within this context when it exits. Intended for long-running jobs."""
    with filesystem.temporary_folder(spark, shared_folder(spark)) as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table with its path, size on disk and observed metrics."""

    rows: DataFrame
    path: str
    size_bytes: int
    metrics: dict[str, Any]

    def where(self, condition: Column | str) -> "Staged":
        """Filter the rows, keeping the full table's size as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Staged":
        """Select or rename columns, keeping the full table's size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def stage(rows: DataFrame, /, **metrics: Column) -> Staged:
    """Materialize ``rows`` as a Parquet table that lasts until the application exits.

    Unlike caching, this survives executor loss, truncates the lineage and gives downstream plans
    accurate size statistics. ``metrics`` are aggregates observed during the write.
    """
    return _write_staged(rows, scratch_path(rows.sparkSession), metrics)


def build_and_stage(
    spark: SparkSession, build_fn: Callable[..., DataFrame], *args
) -> Staged:
    """Stage the result of ``build_fn``, then delete any intermediate tables it staged."""
    path = scratch_path(spark)
    with short_lived_stages(spark):
        return _write_staged(build_fn(*args), path, {})


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, cleaned up when its scope or the application ends."""
    scratch_dir = _scoped_scratch_folder.get() or _scratch_folder(
        spark, shared_folder(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def _write_staged(rows: DataFrame, path: str, metrics: dict[str, Column]) -> Staged:
    spark = rows.sparkSession
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(path, compression="snappy")
    return Staged(
        rows=spark.read.schema(rows.schema).parquet(filesystem.literal(path)),
        path=path,
        size_bytes=filesystem.size_bytes(spark, path),
        metrics=observation.get if metrics else {},
    )
