"""Parquet tables with atomic commits, so jobs can stop at any point and resume.

Each write creates a ``commit=N`` directory. Data and a JSON metadata file with the job's progress
are written to a hidden directory that is then renamed, committing both atomically. Existing
commits are never overwritten or deleted. A table supports one writer at a time and requires a file
system with atomic directory renames.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from hitwatch.sources import filesystem
from hitwatch.sources.exports import unsorted_writes

COMMIT = "commit"
_METADATA_FILE = "_note.json"


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def small_table(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so the optimizer knows its size and if it is empty."""
    schema = _as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class AppendTable:
    """A table that reads as the union of its active commits.

    If ``schema`` is given, the table can be read before its first commit and only those columns
    are written. Otherwise, the schema is taken from the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema and _as_struct(schema)
        self.partition_by = list(partition_by)
        self.progress: dict[str, Any] = {}
        self._first_commit = 1
        commit_dirs = filesystem.glob(spark, f"{filesystem.literal(path)}/{COMMIT}=*")
        self.commits = max((int(d.rpartition("=")[2]) for d in commit_dirs), default=0)
        if self.commits:
            metadata = json.loads(
                filesystem.read_bytes(
                    spark, f"{self._folder(self.commits)}/{_METADATA_FILE}"
                )
            )
            self.schema = StructType.fromJson(metadata["schema"])
            self.progress = metadata["progress"]
            self._first_commit = metadata["first_commit"]

    def add(self, rows: DataFrame, **progress: Any) -> None:
        """Atomically append ``rows`` and record ``progress``."""
        self._commit(rows, progress, self._first_commit)

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Replace the table contents with ``rows``. Old commits stay on disk but are not read."""
        self._commit(rows, progress, self.commits + 1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self.read_with_commit().drop(COMMIT)

    def read_with_commit(self) -> DataFrame:
        """Return the rows of all active commits, including their commit number."""
        return self.read_commits(self._live_commits())

    def read_commits(self, commit_numbers: range) -> DataFrame:
        """Read the given commits, including the commit column, without listing other commits."""
        if not self.schema:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        schema = StructType([*self.schema, StructField(COMMIT, LongType())])
        if not commit_numbers:
            return small_table(self.spark, [], schema)
        commit_dirs = [
            filesystem.literal(self._folder(commit)) for commit in commit_numbers
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*commit_dirs).select(*schema.names)

    def follow(self) -> DataFrame:
        """Return a streaming DataFrame over all commits, consuming whole commits at a time."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(f"{filesystem.literal(self.path)}/{COMMIT}=*")

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{COMMIT}={commit}"

    def _live_commits(self) -> range:
        return range(self._first_commit, self.commits + 1)

    def _commit(
        self, rows: DataFrame, progress: dict[str, Any], first_commit: int
    ) -> None:
        schema = self.schema or rows.schema
        metadata = {
            "progress": progress,
            "first_commit": first_commit,
            "schema": schema.jsonValue(),
        }
        temp_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
        with unsorted_writes(self.spark) if self.partition_by else nullcontext():
            rows.selectExpr(*casts).write.partitionBy(*self.partition_by).parquet(
                temp_dir
            )
        filesystem.write_bytes(
            self.spark, f"{temp_dir}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )
        filesystem.publish(self.spark, temp_dir, self._folder(self.commits + 1))
        self.commits += 1
        self.schema, self.progress, self._first_commit = schema, progress, first_commit


class KeyedTable(AppendTable):
    """A merge-on-read table that returns the latest committed row for each non-null key.

    An upsert writes only the changed rows. The table is compacted every ``compact_after`` commits,
    which limits the number of commits a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        schema: StructType | str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema=schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def add(self, rows: DataFrame, **progress: Any) -> None:
        """Upsert ``rows``, which must be unique by key."""
        if len(self._live_commits()) < self.compact_after:
            super().add(rows, **progress)
        else:
            updates_df = rows.select(
                *self.schema.names, lit(self.commits + 1).alias(COMMIT)
            )
            self.replace(
                self._latest(self.read_with_commit().union(updates_df)), **progress
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self.read_with_commit())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, filtering before merging versions."""
        distinct_keys_df = keys_df.select(*self.keys).distinct()
        return self._merged(
            self.read_with_commit().join(distinct_keys_df, self.keys, "left_semi")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._latest(df) if len(self._live_commits()) > 1 else df.drop(COMMIT)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = df.groupBy(*self.keys).agg(
            max_by(value_struct, COMMIT).alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*").select(*self.schema.names)
