"""Overall, nightly and single-hour traffic reports, with heavy-hitter IP detection."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hitwatch.functions.bots import REQUEST_THRESHOLD
from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import traffic
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from hitwatch.sources.exports import write_csv
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def summarise_traffic(spark: SparkSession, events_path: str) -> JobRun:
    """Report traffic, distinct IPs and bot share overall, per date and per hour of day."""
    files = load_events(spark, events_path, needs_times=True)
    hourly_counts = stage(traffic.hourly_ip_counts(files.events)).rows
    profile = stage(traffic.traffic_profile(hourly_counts)).rows
    return finish(
        profile,
        reports={
            "traffic": profile.orderBy("level", "date", "hour"),
            "top_addresses": traffic.top_addresses(
                traffic.roll_up_hourly_counts(hourly_counts)
            ),
        },
        notes=files.warnings,
    )


@skipping_damaged_files
def inspect_nights(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    start_hour: int = traffic.NIGHT_START,
    end_hour: int = traffic.NIGHT_END,
    threshold: int = REQUEST_THRESHOLD,
    strict: bool = False,
) -> JobRun:
    """Find heavy-hitter IPs during night hours and export all their events from those hours.

    ``start_hour`` and ``end_hour`` are inclusive. If there are no events in that range, adds a
    note, or raises ``ValueError`` when ``strict`` is set.
    """

    def build_reports(hourly_counts: DataFrame) -> dict[str, DataFrame]:
        return {
            "traffic": traffic.traffic_profile(hourly_counts).orderBy(
                "level", "date", "hour"
            )
        }

    in_period = traffic.is_night(start_hour, end_hour)
    label = f"night_{start_hour:02}00_{end_hour:02}59"
    files = load_events(spark, events_path, needs_times=True)
    events = files.events.where(in_period)
    return _analyze_period(
        events, files.warnings, output_dir, label, threshold, build_reports, strict
    )


@skipping_damaged_files
def inspect_hour(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    date: str,
    hour: int,
    threshold: int = REQUEST_THRESHOLD,
    strict: bool = False,
) -> JobRun:
    """Analyze one hour of ``date`` (``YYYY-MM-DD``) and export events from heavy-hitter IPs."""

    def build_reports(hourly_counts: DataFrame) -> dict[str, DataFrame]:
        return {
            "traffic": traffic.hourly_overview(hourly_counts, threshold),
            "top_addresses": traffic.top_ips_per_hour(hourly_counts),
        }

    day = datetime.datetime.strptime(date, "%Y-%m-%d").date()
    in_period = traffic.is_in_hour(day, hour)
    label = f"{day:%Y%m%d}_{hour:02}00"
    files = load_events(spark, events_path, needs_times=True, date=day)
    # One hour is a small fraction of the input, so staging it is cheaper than a second scan.
    events = stage(
        files.events.where(in_period).select("ts", "ip", "ua_is_bot", "ua_header")
    ).rows
    return _analyze_period(
        events, files.warnings, output_dir, label, threshold, build_reports, strict
    )


def _analyze_period(
    events: DataFrame,
    warnings: list[str],
    output_dir: str,
    label: str,
    threshold: int,
    build_reports: Callable[[DataFrame], dict[str, DataFrame]],
    strict: bool,
) -> JobRun:
    hourly_counts = stage(traffic.hourly_ip_counts(events), rows=count("*"))
    if strict and not hourly_counts.metrics["rows"]:
        raise ValueError(f"there are no rows in period {label}")
    ip_counts = traffic.roll_up_hourly_counts(hourly_counts.rows)
    heavy_ips = stage(
        traffic.filter_heavy_hitters(ip_counts, threshold), rows=count("*")
    )
    heavy_hitters = traffic.heavy_hitters(heavy_ips.rows, threshold)
    rows = traffic.heavy_hitter_rows(events, heavy_ips)
    export = partial(
        write_csv, rows, f"{output_dir}/heavy_rows_{label}_{make_run_timestamp()}"
    )
    run = finish(
        rows,
        reports={
            **build_reports(hourly_counts.rows),
            "heavy_hitters": traffic.summarise_heavy_hitters(heavy_hitters),
        },
        writes={"heavy_rows": export} if heavy_ips.metrics["rows"] else {},
        notes=warnings,
    )
    if not hourly_counts.metrics["rows"]:
        run.note(f"there are no rows in period {label}")
    elif not heavy_ips.metrics["rows"]:
        run.note(f"no address is heavy in period {label}")
    return run
