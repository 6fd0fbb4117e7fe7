"""Queries for daily, hourly and night traffic, heavy hitters and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs.incremental import update_visitor_summaries
from hitwatch.jobs.traffic import inspect_hour, inspect_nights, summarise_traffic
from hitwatch.operators import sketches, traffic
from hitwatch.sources.catalog import site_hits, table_path
from hitwatch.sources.workspace import new_folder


def _night_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_hits(spark, data_dir).where(traffic.is_night())


def traffic_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requests, distinct IPs and bot share overall, by date and by hour of day."""
    return summarise_traffic(spark, table_path(data_dir, "site_hits")).result


def night_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all night events from IPs that are heavy hitters at night."""
    events_path = table_path(data_dir, "site_hits")
    return inspect_nights(spark, events_path, new_folder(spark, "nights")).result


def hour_drilldown_job(
    spark: SparkSession, data_dir: str, date: str = "2024-10-03", hour: int = 19
) -> DataFrame:
    """Return the events from heavy-hitter IPs for the given date and hour."""
    events_path = table_path(data_dir, "site_hits")
    return inspect_hour(
        spark, events_path, new_folder(spark, "hour"), date, hour
    ).result


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by request count."""
    return traffic.top_addresses(traffic.ip_request_counts(site_hits(spark, data_dir)))


def night_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise night requests, distinct IPs and bot traffic overall, by hour and by date."""
    profile = traffic.traffic_profile(
        traffic.hourly_ip_counts(_night_events(spark, data_dir))
    )
    return profile.drop("humans", "first_date", "last_date")


def night_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (IP, bot status) pairs with over 100 night requests, and their night traffic share."""
    return traffic.find_night_heavy_hitters(site_hits(spark, data_dir))


def heavy_hitter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise night heavy hitters by bot status."""
    heavy_hitters = traffic.heavy_hitters(
        traffic.ip_request_counts(_night_events(spark, data_dir))
    )
    return traffic.summarise_heavy_hitters(heavy_hitters)


def night_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each night's heavy-hitter IPs and count how often they recur."""
    return traffic.recurring_heavy_hitters(_night_events(spark, data_dir))


def every_hour_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requests, distinct IPs, bot traffic and heavy hitters per hourly window."""
    return traffic.hourly_overview(traffic.hourly_ip_counts(site_hits(spark, data_dir)))


def every_hour_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by request count in each hourly window."""
    return traffic.top_ips_per_hour(
        traffic.hourly_ip_counts(site_hits(spark, data_dir))
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs and sessions per day and trailing week from stored daily sketches."""
    summary_dir = new_folder(spark, "visitor-summaries")
    return update_visitor_summaries(site_hits(spark, data_dir), summary_dir).result


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with roughly 0.2% or more of each day's rows using a frequent-items sketch."""
    return sketches.approx_heavy_hitters(site_hits(spark, data_dir))


def approx_ip_request_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of requests per IP to help choose a bot detection threshold."""
    return sketches.request_quantiles(site_hits(spark, data_dir))
