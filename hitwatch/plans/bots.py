"""Queries for tagged and hidden bots, and for IPs that are linked to them or behave like them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hitwatch.jobs.bots import find_hidden_bots, score_bot_behaviour
from hitwatch.operators import behaviour, bots, links, pacing
from hitwatch.sources.catalog import legacy_hits, site_hits, table_path
from hitwatch.sources.workspace import new_folder


def hidden_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tagged and hidden bot events with their detection signals."""
    run = find_hidden_bots(
        spark, table_path(data_dir, "site_hits"), new_folder(spark, "bots")
    )
    signals = "request_count", "suspicious_ua", "is_hidden_bot"
    return run.result.select(
        "file_name", "ts", "event", "ip", "ua_is_bot", "ua_header", *signals
    )


def hidden_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add bot flags to every event, including human events and those with a null IP."""
    return bots.flag_bots(site_hits(spark, data_dir))


def bot_tag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three interpretations of the bot tag across the current and legacy schemas."""
    current, legacy = (
        bots.compare_tag_interpretations(read(spark, data_dir)).select(
            lit(name).alias("source"), "*"
        )
        for name, read in (("site_hits", site_hits), ("legacy_hits", legacy_hits))
    )
    return current.union(legacy)


def suspicious_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bot-like user agents and how much of their traffic is untagged."""
    return bots.summarise_suspicious_user_agents(site_hits(spark, data_dir))


def top_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active bot IPs."""
    return bots.top_bots(bots.build_ip_profiles(site_hits(spark, data_dir)))


def bot_detection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, unique IP count and totals for human, tagged and hidden traffic."""
    return bots.summarise_detections(bots.build_ip_profiles(site_hits(spark, data_dir)))


def bot_class_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human, tagged bot and hidden bot requests per hour of day."""
    return bots.count_classes_by_hour(site_hits(spark, data_dir))


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic is classified as hidden bots at several request thresholds."""
    return bots.sweep_thresholds(bots.build_ip_profiles(site_hits(spark, data_dir)))


def ip_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's peak request count in a 60-second sliding window."""
    return pacing.burst_rates(site_hits(spark, data_dir))


def ip_request_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's most common interval between page views, to detect periodic scripts."""
    return pacing.request_periodicity(site_hits(spark, data_dir))


def bot_evidence_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IPs flagged by each combination of the tag, user agent, volume and night detectors."""
    return bots.compute_detector_overlap(site_hits(spark, data_dir))


def heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find /24 and /64 networks whose IPs exceed the request threshold only in aggregate."""
    return bots.find_high_volume_networks(
        bots.build_ip_profiles(site_hits(spark, data_dir))
    )


def peaks_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest minutes with and without bot traffic, each with both ranks."""
    return bots.compare_peaks(site_hits(spark, data_dir))


def linked_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP to its connected component, linking IPs that share a visitor cookie."""
    return links.linked_ip_groups(site_hits(spark, data_dir))


def bot_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs linked to a tagged bot through shared cookies, with their distance in hops."""
    return links.distance_to_bots(site_hits(spark, data_dir))


def ip_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation forest anomaly score for each IP."""
    return behaviour.score_anomalies(site_hits(spark, data_dir))


def bot_behaviour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much each IP behaves like a tagged bot, using a model not trained on that IP."""
    return score_bot_behaviour(spark, table_path(data_dir, "site_hits")).result
