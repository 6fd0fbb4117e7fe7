"""Queries for page order, device usage and navigation within sessions."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.functions.devices import DEVICE_FLAGS
from hitwatch.jobs.sessions import check_page_order, profile_devices
from hitwatch.operators import devices, journeys, page_order, scorecard
from hitwatch.sources.catalog import hit_feed, site_hits, table_path
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import new_folder


def page_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page-number resets and skips in each session."""
    events_path = table_path(data_dir, "site_hits")
    return check_page_order(spark, events_path, new_folder(spark, "page-order")).result


def page_order_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of resets, skips and normal records."""
    events = page_order.classify_events(
        page_order.page_events(site_hits(spark, data_dir))
    )
    return page_order.shares(events.agg(*page_order.event_counts()))


def page_order_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page-number resets and skips in feed arrival order."""
    return page_order.anomalies_by_arrival(hit_feed(spark, data_dir))


def page_order_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page-order anomaly rate per user agent to help isolate tracker bugs."""
    return page_order.anomalies_by_user_agent(site_hits(spark, data_dir))


def device_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions by device type for each daily file."""
    return profile_devices(spark, table_path(data_dir, "site_hits")).result


def device_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with more than one device flag set."""
    return devices.find_device_flag_conflicts(site_hits(spark, data_dir)).select(
        "file_name", "ts", SESSION, "ua_header", *DEVICE_FLAGS.values(), "true_flags"
    )


def multi_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than one device type across the whole dataset."""
    return devices.find_multi_device_sessions(site_hits(spark, data_dir))


def multi_device_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with flags indicating whether their session is multi-device."""
    return devices.mark_multi_device(site_hits(spark, data_dir)).select(
        "file_name", "ts", "event", SESSION, "multi_by_types", "multi_by_flags"
    )


def sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per hour of day, overall and by device type."""
    return devices.count_sessions_by_hour(site_hits(spark, data_dir))


def shared_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions shared by multiple IPs and count the switches between those IPs."""
    return journeys.shared_sessions(site_hits(spark, data_dir))


def navigation_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session by the mean surprisal of its transitions between site sections."""
    return journeys.navigation_surprise(site_hits(spark, data_dir))


def session_anomaly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bot, night-traffic, device, page-order and content ID anomalies per session."""
    return scorecard.session_scorecard(site_hits(spark, data_dir))
