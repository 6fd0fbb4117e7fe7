"""Queries for page-view peaks and drops and their relation to the TV schedule."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import spikes
from hitwatch.operators import broadcasts, extrema, series
from hitwatch.sources.catalog import site_hits, table_path, tv_schedule
from hitwatch.sources.workspace import new_folder


def _page_views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.page_view_series(site_hits(spark, data_dir))


def spike_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten minutes by page views, classified against the TV schedule."""
    input_paths = table_path(data_dir, "site_hits"), table_path(data_dir, "tv_schedule")
    return spikes.explain_spikes(
        spark, *input_paths, new_folder(spark, "spikes")
    ).result


def peak_matches_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten busiest minutes and their matching broadcasts to CSV and read them back."""
    input_paths = table_path(data_dir, "site_hits"), table_path(data_dir, "tv_schedule")
    return spikes.export_peak_matches(
        spark, *input_paths, new_folder(spark, "peak-matches")
    ).result


def minute_local_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute and mark the strict local maxima."""
    return extrema.mark_local_maxima(_page_views_per_minute(spark, data_dir))


def second_local_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect short bursts as strict local maxima of page views per second."""
    return extrema.local_maxima(
        series.page_view_series(site_hits(spark, data_dir), "1 second")
    )


def content_local_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local peaks per content item, which site-wide aggregation can mask."""
    return series.content_peaks(site_hits(spark, data_dir))


def peak_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages in each of the ten busiest minutes."""
    return series.top_pages_per_peak(site_hits(spark, data_dir))


def traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least ten minutes with no events."""
    return series.find_outages(site_hits(spark, data_dir))


def programme_type_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently scheduled programme types."""
    return broadcasts.rank_programme_types(tv_schedule(spark, data_dir))


def minute_show_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join per-minute page views to the broadcasts on air at that time."""
    return broadcasts.match_shows(
        _page_views_per_minute(spark, data_dir), tv_schedule(spark, data_dir)
    )


def local_peak_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all local page-view peaks and classify them against the TV schedule."""
    peaks = series.rank_peaks(
        extrema.local_maxima(_page_views_per_minute(spark, data_dir)).drop("runner_up")
    )
    classified_peaks = broadcasts.classify_peaks(peaks, tv_schedule(spark, data_dir))
    return classified_peaks.select(
        "ts", "requests", "place", "matches", "verdict", "show_line"
    )


def traffic_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match local minima of per-minute and hourly page views to broadcasts that just ended."""
    return broadcasts.match_drops_to_show_endings(
        site_hits(spark, data_dir), tv_schedule(spark, data_dir)
    )


def show_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, distinct IPs and sessions during each broadcast."""
    return broadcasts.compute_audience_metrics(
        site_hits(spark, data_dir), tv_schedule(spark, data_dir)
    )


def programme_type_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic lift while each programme type is on air."""
    return broadcasts.compute_lift_by_type(
        _page_views_per_minute(spark, data_dir), tv_schedule(spark, data_dir)
    )
