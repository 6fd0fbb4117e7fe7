"""Match page-view peaks against the TV schedule."""

from functools import partial

from pyspark.sql import SparkSession

from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import broadcasts, extrema, series
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from hitwatch.sources.exports import read_csv, write_csv
from hitwatch.sources.schedule import read_schedule
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def explain_spikes(
    spark: SparkSession,
    events_path: str,
    schedule_path: str,
    output_dir: str,
    peaks: int = series.TOP_PEAKS,
    neighbours: int = extrema.NEIGHBOURS,
    popular_types: int = broadcasts.POPULAR_TYPE_COUNT,
    local_maxima_only: bool = False,
) -> JobRun:
    """Find the top minutes by page views and check whether a popular broadcast explains each.

    Writes the full per-minute time series and the peaks with all matching broadcasts to CSV.
    """
    schedule = read_schedule(spark, schedule_path)
    files = load_events(spark, events_path, needs_times=True)
    views = series.page_view_series(files.events)
    views = stage(extrema.mark_local_maxima(views, order=neighbours)).rows
    peak_minutes = series.top_peaks(views, peaks, local_maxima_only)
    classified = broadcasts.classify_peaks(peak_minutes, schedule, popular_types).drop(
        "show_line"
    )
    matches = broadcasts.with_matched_shows(peak_minutes, schedule)
    run_ts = make_run_timestamp()
    return finish(
        classified,
        reports={
            "popular_types": broadcasts.rank_programme_types(schedule, popular_types),
            "peaks": series.top_peaks(classified, peaks),
        },
        writes={
            "minutes": partial(
                write_csv, views.orderBy("ts"), f"{output_dir}/minutes_{run_ts}"
            ),
            "peaks": partial(
                write_csv,
                series.top_peaks(matches, peaks),
                f"{output_dir}/peaks_{run_ts}",
            ),
        },
        notes=files.warnings,
    )


@skipping_damaged_files
def export_peak_matches(
    spark: SparkSession,
    events_path: str,
    schedule_path: str,
    output_dir: str,
    peaks: int = series.TOP_PEAKS,
) -> JobRun:
    """Export the peak minutes and their matching broadcasts to CSV, then read the export back."""
    schedule = read_schedule(spark, schedule_path)
    files = load_events(spark, events_path, needs_times=True)
    peak_minutes = series.top_peaks(series.page_view_series(files.events), peaks)
    matches = broadcasts.with_matched_shows(peak_minutes, schedule)
    path = write_csv(matches, f"{output_dir}/peaks_{make_run_timestamp()}")
    exported = read_csv(spark, path, matches.schema)
    return finish(exported, written={"peaks": path}, notes=files.warnings)
