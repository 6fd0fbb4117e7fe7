"""Jobs that update tables incrementally as daily files arrive.

Each job processes only the files its table has not recorded, in name order, and commits the changes
atomically with the file names. Runs are therefore idempotent and can be interrupted at any point
without losing or double-counting rows. ``files`` lists the available files and defaults to all
files in ``events``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, when

from hitwatch.functions.bots import REQUEST_THRESHOLD
from hitwatch.jobs.run import JobRun, finish
from hitwatch.operators import bots, sketches
from hitwatch.operators.series import page_view_series
from hitwatch.sources.events import file_names
from hitwatch.sources.tables import AppendTable, KeyedTable
from hitwatch.sources.workspace import stage

_MINUTE_SCHEMA = "ts timestamp_ntz, requests long, files long, last_file string"
_IP_PROFILE_SCHEMA = (
    "ip string, caught_in string, requests long, tagged_rows long, suspicious_rows long, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def update_minute_table(
    events: DataFrame, table_dir: str, files: Sequence[str] | None = None
) -> JobRun:
    """Upsert per-minute page views from new files, adding late rows to existing minutes."""
    table = KeyedTable(events.sparkSession, table_dir, ["ts"], schema=_MINUTE_SCHEMA)
    _apply_new_files(events, files, table, partial(_build_minute_upserts, table))
    return finish(table.read(), written={"minutes": table_dir})


def update_bot_register(
    events: DataFrame,
    table_dir: str,
    files: Sequence[str] | None = None,
    threshold: int = REQUEST_THRESHOLD,
) -> JobRun:
    """Upsert IP profiles from new files and return all IPs flagged as bots so far.

    An IP is flagged in the first file where it has a tagged or suspicious row, or its cumulative
    row count exceeds ``threshold``. Unflagged IPs are stored too, as they may exceed it later.
    """
    table = KeyedTable(
        events.sparkSession, table_dir, ["ip"], schema=_IP_PROFILE_SCHEMA
    )
    _apply_new_files(
        events, files, table, partial(_build_ip_profile_upserts, table, threshold)
    )
    hidden = bots.hidden_rows(col("requests") > threshold).alias("hidden_rows")
    bot_ips = (
        table.read()
        .where(col("caught_in").isNotNull())
        .select(
            "ip",
            "caught_in",
            "requests",
            "tagged_rows",
            hidden,
            "first_seen",
            "last_seen",
        )
    )
    return finish(bot_ips, written={"register": table_dir})


def update_visitor_summaries(
    events: DataFrame, table_dir: str, files: Sequence[str] | None = None
) -> JobRun:
    """Append sketches of new files to the daily summaries; estimate daily and weekly visitors."""
    table = AppendTable(events.sparkSession, table_dir)
    _apply_new_files(events, files, table, sketches.daily_summaries)
    return finish(
        sketches.estimate_visitors(table.read()), written={"summaries": table_dir}
    )


def _apply_new_files(
    events: DataFrame,
    files: Sequence[str] | None,
    table: AppendTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    processed = table.progress.get("files", [])
    pending = sorted(
        set(file_names(events) if files is None else files).difference(processed)
    )
    if pending or not table.commits:
        table.add(
            transform(events.where(col("file_name").isin(pending))),
            files=processed + pending,
        )


def _build_minute_upserts(table: KeyedTable, new: DataFrame) -> DataFrame:
    partial_counts = page_view_series(new, per=["file_name"]).select(
        "ts", "requests", lit(1).alias("files"), col("file_name").alias("last_file")
    )
    partial_counts = stage(partial_counts).rows
    return (
        partial_counts.unionByName(table.lookup(partial_counts))
        .groupBy("ts")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("files").alias("files"),
            F.max("last_file").alias("last_file"),
        )
    )


def _build_ip_profile_upserts(
    table: KeyedTable, threshold: int, new: DataFrame
) -> DataFrame:
    file_profiles = stage(bots.build_ip_profiles(new, "file_name")).rows
    # The stored profile has a null file name, so it sorts first.
    cumulative_window = Window.partitionBy("ip").orderBy(asc_nulls_first("file_name"))
    has_bot_rows = col("tagged_rows") + col("suspicious_rows") > 0
    is_bot = has_bot_rows | (F.sum("requests").over(cumulative_window) > threshold)
    return (
        file_profiles.unionByName(table.lookup(file_profiles), allowMissingColumns=True)
        .withColumn("caught_by", when(is_bot, col("file_name")))
        .groupBy("ip")
        .agg(
            coalesce(F.min("caught_in"), F.min("caught_by")).alias("caught_in"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "tagged_rows", "suspicious_rows")
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
