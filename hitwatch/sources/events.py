"""Discover and load daily event files with varying schemas, skipping unreadable files."""

import datetime
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from hitwatch.concurrency import run_concurrently
from hitwatch.functions.parsing import parse_iso_timestamp
from hitwatch.session import NANOS_AS_LONG_SETTING
from hitwatch.sources import damage, filesystem
from hitwatch.sources.layouts import (
    Layout,
    conform,
    describe_layout,
    has_string_timestamps,
)

DAILY_FILES = "data_*.parquet"
ALL_FILES = "*.parquet"
ANY_NAME = "[^_.]*"

# Maximum number of Spark jobs per pass over the Parquet footers, regardless of the source count.
FOOTER_JOBS = 32

# Spark error conditions for a source that is not Parquet or contains no data files. Other
# failures, such as a lost connection, do not indicate a bad file and must fail the job.
_UNREADABLE = (
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_MERGE_SCHEMAS",
)

# Index column written by pandas. Keeping it would make duplicate rows look distinct.
_PANDAS_INDEX = "__index_level_0__"


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class Rejection:
    """The reason a source was rejected: ``unreadable``, ``no_ts`` or ``bad_ts``."""

    status: str
    bad_times: int = 0

    def describe(self, name: str) -> str:
        """Return a user-facing message explaining the rejection."""
        return {
            "unreadable": f"skipped unreadable file {name}",
            "no_ts": f"skipped file {name}, which has no ts column",
            "bad_ts": f"skipped file {name}, in which {self.bad_times} times cannot be read",
        }[self.status]


@dataclass(frozen=True)
class EventFiles:
    """The result of loading events: one scan per layout, plus the loaded and rejected sources.

    Each scan has a ``file_name`` column with the name of the row's source. Sources that already
    have this column keep their own values; ``bring_names`` indicates whether any do.
    """

    scans: list[DataFrame]
    loaded: list[str]
    rejected: dict[str, Rejection]
    bring_names: bool

    @property
    def skipped(self) -> list[str]:
        """The names of the ``rejected`` sources."""
        return list(map(filesystem.base_name, self.rejected))

    @cached_property
    def events(self) -> DataFrame:
        """All rows, conformed to the declared event schema."""
        return _union(map(conform, self.scans))

    @property
    def as_written(self) -> DataFrame:
        """All rows with their original columns and types, for schema validation jobs."""
        return _union(self.scans)

    @property
    def file_names(self) -> list[str]:
        """The distinct ``file_name`` values, from the file listing if possible to avoid a scan."""
        return file_names(self.events) if self.bring_names else self.loaded

    @property
    def layouts(self) -> list[Layout]:
        """The differences between each scan's schema and the declared schema."""
        return [describe_layout(scan.schema) for scan in self.scans]

    @property
    def absent(self) -> set[str]:
        """The event columns missing from every loaded file."""
        return set.intersection(*(set(layout.absent) for layout in self.layouts))

    @property
    def warnings(self) -> list[str]:
        """User-facing warnings about rejected sources and schema differences."""
        differences = [line for layout in self.layouts for line in layout.differences()]
        return [
            *map(Rejection.describe, self.rejected.values(), self.skipped),
            *differences,
        ]


def file_names(events: DataFrame) -> list[str]:
    """Return the distinct daily file names in ``events``, sorted by name (arrival order)."""
    return sorted(
        row.file_name for row in events.select("file_name").distinct().collect()
    )


def find_event_files(
    spark: SparkSession, path: str, pattern: str = DAILY_FILES
) -> list[str]:
    """Resolve ``path`` to Parquet sources, each a file or a directory of part files.

    ``path`` may be a single source, a glob pattern or a directory. A directory is searched for
    ``pattern`` first, falling back to ``*.parquet`` and then to the ``date=...`` partitions of an
    event store.
    """
    if not filesystem.exists(spark, path):
        patterns = [path]
    elif _is_single_source(spark, path):
        patterns = [filesystem.literal(path)]
    elif filesystem.is_folder(spark, path):
        escaped_dir = filesystem.literal(path)
        patterns = [
            f"{escaped_dir}/{name_glob}" for name_glob in (pattern, ALL_FILES, "date=*")
        ]
    else:
        raise ValueError(f"{path} is neither a .parquet file nor a folder")
    for candidate in patterns:
        if sources := filesystem.glob(spark, candidate):
            return sources
    raise FileNotFoundError(f"no Parquet event file found at {path}")


def load_events(
    spark: SparkSession,
    path: str,
    pattern: str = DAILY_FILES,
    *,
    needs_times: bool = False,
    date: datetime.date | None = None,
) -> EventFiles:
    """Load the sources found by :func:`find_event_files` as a single event dataset.

    Sources with the same schema share a scan, so the query plan grows with the number of layouts
    rather than files. With ``needs_times``, an entire source is rejected if ``ts`` is missing or
    contains an unparseable string. ``date`` enables partition pruning for an event store; daily
    files are always read in full because late-arriving rows appear in later files. Raises
    ``ValueError`` if every source is rejected.
    """
    sources = find_event_files(spark, path, pattern)
    if date and all(map(_is_date_partition, sources)):
        sources = [
            source for source in sources if source.endswith(f"={date}")
        ] or sources[:1]
    schemas, grouped = _readable_schemas(
        spark, damage.exclude_corrupt_sources(spark, sources)
    )
    rejected = {
        source: Rejection("unreadable") for source in sources if source not in schemas
    }
    if needs_times:
        rejected |= _find_timestamp_rejections(spark, schemas, grouped)
    schemas = {
        source: schema for source, schema in schemas.items() if source not in rejected
    }
    event_files = EventFiles(
        scans=_build_scans(spark, schemas, date),
        loaded=[
            filesystem.base_name(source) for source in sources if source in schemas
        ],
        rejected=dict(sorted(rejected.items())),
        bring_names=any("file_name" in schema.names for schema in schemas.values()),
    )
    if not schemas:
        reasons = "; ".join(event_files.warnings[:3])
        raise ValueError(
            f"none of the {len(sources)} event files at {path} can be read: {reasons}"
        )
    return event_files


def _is_date_partition(source: str) -> bool:
    return filesystem.base_name(source).startswith("date=")


def _group_by_schema_and_depth(
    schemas: dict[str, StructType],
) -> list[tuple[list[str], StructType]]:
    """Group sources by schema and path depth."""
    groups = defaultdict(list)
    for source in sorted(schemas):
        groups[schemas[source], source.count("/")].append(source)
    return [(sources, schema) for (schema, _), sources in groups.items()]


def _find_timestamp_rejections(
    spark: SparkSession, schemas: dict[str, StructType], grouped: set[str]
) -> dict[str, Rejection]:
    """Return rejections for sources with no ``ts`` column or with unparseable timestamps.

    The column is scanned only if it is a string or the source uses its group's merged schema.
    """
    rejected = {}
    for sources, schema in _group_by_schema_and_depth(schemas):
        is_string = has_string_timestamps(schema)
        to_scan = [
            s
            for s in sources
            if is_string or s in grouped and not _is_date_partition(s)
        ]
        if "ts" in describe_layout(schema).absent:
            rejected |= dict.fromkeys(sources, Rejection("no_ts"))
        elif to_scan:
            is_invalid = (col("ts") != "") & parse_iso_timestamp(col("ts")).isNull()
            counts = _read(spark, to_scan, schema).groupBy(_source_path(to_scan))
            counts = counts.agg(
                count("ts"), count_if(is_invalid) if is_string else lit(0)
            )
            for encoded_path, non_null_count, invalid_count in counts.collect():
                source = unquote(encoded_path)
                if invalid_count:
                    rejected[source] = Rejection("bad_ts", invalid_count)
                elif (
                    not non_null_count
                    and "ts" in describe_layout(_merged_schema(spark, [source])).absent
                ):
                    rejected[source] = Rejection("no_ts")
    return rejected


def _is_single_source(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` suffix or is a streaming file sink.

    A sink is read as one source because only its metadata log identifies the committed files.
    """
    has_parquet_suffix = filesystem.base_name(path).lower().endswith(".parquet")
    return has_parquet_suffix or filesystem.exists(spark, f"{path}/_spark_metadata")


def _readable_schemas(
    spark: SparkSession, sources: list[str]
) -> tuple[dict[str, StructType], set[str]]:
    """Return each readable source's schema and the set of sources that use a merged group schema.

    Large source lists are inferred in groups. A group is split and retried only if it fails.
    """
    group_size = math.ceil(len(sources) / FOOTER_JOBS) or 1
    groups = {
        sources[i]: sources[i : i + group_size]
        for i in range(0, len(sources), group_size)
    }
    merged_schemas = run_concurrently(
        spark,
        {key: partial(_merged_schema, spark, group) for key, group in groups.items()},
    )
    schemas, grouped = {}, set()
    for key, group in groups.items():
        if merged_schemas[key] is not None:
            schemas |= dict.fromkeys(group, merged_schemas[key])
            grouped.update(group if len(group) > 1 else ())
        elif len(group) > 1:
            retry_schemas, retry_grouped = _readable_schemas(spark, group)
            schemas = schemas | retry_schemas
            grouped = grouped | retry_grouped
    return schemas, grouped


def _merged_schema(spark: SparkSession, sources: list[str]) -> StructType | None:
    """Return the merged schema of ``sources``, or ``None`` if any is unreadable or incompatible."""
    try:
        df = spark.read.parquet(*map(filesystem.literal, sources), mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _UNREADABLE):
            return None
        if "TIMESTAMP(NANOS" in str(error):
            raise ValueError(
                f"set {NANOS_AS_LONG_SETTING} to read times in nanoseconds"
            ) from error
        raise
    return df.schema if len(sources) == 1 or _covers_all_sources(df, sources) else None


def _covers_all_sources(df: DataFrame, sources: list[str]) -> bool:
    """Return whether every source contributes an input file to ``df``.

    When reading multiple sources, Spark silently skips empty ones, which may still be mid-write.
    """
    path_parts = {part for file in df.inputFiles() for part in unquote(file).split("/")}
    return path_parts.issuperset(map(filesystem.base_name, sources))


def _read(spark: SparkSession, sources: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(filesystem.literal, sources))


def _build_scans(
    spark: SparkSession, schemas: dict[str, StructType], date: datetime.date | None
) -> list[DataFrame]:
    scans = []
    for sources, schema in _group_by_schema_and_depth(schemas):
        df = _read(spark, sources, schema).drop(_PANDAS_INDEX)
        partitions = (
            filesystem.glob(spark, f"{filesystem.literal(s)}/date=*") for s in sources
        )
        if date and "date" in schema.names and all(partitions):
            df = df.where(col("date") == date)
        if "file_name" not in schema.names:
            df = df.select(_source_name(sources).alias("file_name"), "*")
        scans.append(df)
    return scans


def _source_path(sources: list[str]) -> Column:
    """Return each row's URL-encoded source path. All ``sources`` must have the same path depth."""
    return substring_index("_metadata.file_path", "/", sources[0].count("/") + 1)


def _source_name(sources: list[str]) -> Column:
    """Return each row's source name. Filtering on this column lets Spark prune entire files."""
    name = substring_index(_source_path(sources), "/", -1)
    if all(
        quote(base_name, "=") == base_name
        for base_name in map(filesystem.base_name, sources)
    ):
        return name
    return url_decode(replace(name, lit("+"), lit("%2B")))
