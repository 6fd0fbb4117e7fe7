"""Queries that run each streaming job to completion on a replay of the archived feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hitwatch.concurrency import run_concurrently
from hitwatch.operators import facets
from hitwatch.sources.catalog import hit_feed, site_hits, tv_schedule
from hitwatch.sources.workspace import new_folder, scratch_path
from hitwatch.streaming import bots, hygiene, intervals, outages, peaks, sessions
from hitwatch.streaming.feed import Feed
from hitwatch.streaming.replay import replay


def _replay_feed(
    spark: SparkSession, data_dir: str, order_by: str = "received_ts"
) -> Feed:
    return replay(hit_feed(spark, data_dir), scratch_path(spark), order_by)


def stream_clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's on-time events, deduplicated and excluding tagged bots."""
    return hygiene.clean_feed(
        _replay_feed(spark, data_dir), new_folder(spark, "live-clean")
    ).result


def stream_missing_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and quarantined deliveries by arrival hour."""
    output_dir = new_folder(spark, "live-missing-nodes")
    return hygiene.route_missing_nodes(_replay_feed(spark, data_dir), output_dir).result


def stream_minute_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute, including late-arriving rows."""
    return peaks.track_minutes(
        _replay_feed(spark, data_dir), new_folder(spark, "live-minutes")
    ).result


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each local page-view peak, classified against the TV schedule."""
    feed = _replay_feed(spark, data_dir)
    schedule = tv_schedule(spark, data_dir)
    return peaks.alert_on_spikes(
        feed, schedule, new_folder(spark, "live-spikes")
    ).result


def stream_interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute traffic features with approximate distinct IP counts."""
    output_dir = new_folder(spark, "live-intervals")
    return intervals.track_intervals(_replay_feed(spark, data_dir), output_dir).result


def stream_interval_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five-minute intervals with an isolation forest trained on the daily files."""
    feed = _replay_feed(spark, data_dir)
    history = site_hits(spark, data_dir)
    return intervals.score_live_intervals(
        feed, history, new_folder(spark, "live-scores")
    ).result


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with more than 100 requests in a one-hour sliding window."""
    output_dir = new_folder(spark, "live-heavy-hitters")
    return bots.alert_on_heavy_hitters(_replay_feed(spark, data_dir), output_dir).result


def stream_hidden_bot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery that triggered detection of each hidden bot."""
    feed = _replay_feed(spark, data_dir, order_by="delivery_id")
    return bots.alert_on_hidden_bots(feed, new_folder(spark, "live-hidden-bots")).result


def stream_page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page-number resets and skips in event-time order."""
    output_dir = new_folder(spark, "live-page-order")
    return sessions.watch_page_order(_replay_feed(spark, data_dir), output_dir).result


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each visitor's events, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.cut_visits(
        _replay_feed(spark, data_dir), new_folder(spark, "live-visits")
    ).result


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages: gaps of more than five minutes without a fresh row."""
    output_dir = new_folder(spark, "live-outages")
    return outages.alert_on_outages(_replay_feed(spark, data_dir), output_dir).result


def universal_anomaly_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in any column of the daily files and the feed, labelled by ``source``."""
    baseline_dir = new_folder(spark, "baseline")
    historical_anomalies, feed = run_concurrently(
        spark,
        {
            "history": partial(
                facets.search_history, site_hits(spark, data_dir), baseline_dir
            ),
            "feed": partial(_replay_feed, spark, data_dir),
        },
    ).values()
    live_run = intervals.search_live_columns(
        feed, baseline_dir, new_folder(spark, "live-search")
    )
    return historical_anomalies.select(lit("site_hits").alias("source"), "*").union(
        live_run.result.select(lit("hit_feed").alias("source"), "*")
    )
