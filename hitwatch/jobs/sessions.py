"""Session-level checks for page order and device usage."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import devices, page_order
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from hitwatch.sources.exports import read_parquet, write_parquet
from hitwatch.sources.schemas import SESSION, VISITOR
from hitwatch.sources.tables import small_table
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def check_page_order(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    visitor_column: str = VISITOR,
    session_column: str = SESSION,
) -> JobRun:
    """Drop duplicates and flagged bots, then write each session's page-number resets and skips."""
    files = load_events(spark, events_path, needs_times=True)
    pages = page_order.page_events(files.events, visitor_column, session_column)
    pages = stage(pages, rows_read=count("*"))
    observation = Observation()
    events = page_order.classify_events(pages.rows).observe(
        observation, *page_order.event_counts()
    )
    anomalies = page_order.anomalies(events)
    path = write_parquet(anomalies, f"{output_dir}/page_order_{make_run_timestamp()}")
    metrics = pages.metrics | observation.get
    counts = small_table(
        spark, [metrics], ", ".join(f"{name} bigint" for name in metrics)
    )
    return finish(
        read_parquet(spark, path, anomalies.schema),
        reports={
            "row_counts": counts.drop("resets", "skips"),
            "shares": page_order.shares(counts),
        },
        written={"anomalies": path},
        notes=files.warnings,
    )


@skipping_damaged_files
def profile_devices(spark: SparkSession, events_path: str) -> JobRun:
    """Profile each daily file's sessions by device and by hour of day."""
    files = load_events(spark, events_path, needs_times=True)
    usage = stage(devices.device_usage(files.events)).rows
    hourly_sessions = devices.count_sessions_by_hour(files.events, per=["file_name"])
    run = finish(
        usage,
        reports={
            "device_usage": usage.orderBy("file_name"),
            "sessions_per_hour": hourly_sessions.orderBy("file_name", "hour"),
        },
        notes=files.warnings,
    )
    if conflict_count := sum(
        row["conflict_rows"] for row in run.reports["device_usage"]
    ):
        run.note(f"{conflict_count} rows have more than one device flag set")
    return run
