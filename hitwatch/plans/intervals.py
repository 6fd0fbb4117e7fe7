"""Queries for per-interval traffic features and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs.intervals import (
    find_odd_intervals,
    search_new_files,
    train_then_score,
)
from hitwatch.operators import facets, intervals
from hitwatch.sources.catalog import site_hits, table_path, tv_schedule
from hitwatch.sources.workspace import new_folder

FEATURE_WIDTHS_MINUTES = (1, 5, 15, 60)


def _scored_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.fit_interval_forest(
        intervals.interval_features(site_hits(spark, data_dir))
    )[1]


def interval_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each five-minute interval with its features, isolation forest score and anomaly flag."""
    events_path = table_path(data_dir, "site_hits")
    return find_odd_intervals(spark, events_path, new_folder(spark, "intervals")).result


def interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic features over intervals of 1, 5, 15 and 60 minutes."""
    return intervals.features_at_widths(
        site_hits(spark, data_dir), FEATURE_WIDTHS_MINUTES
    )


def interval_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise anomalous intervals overall and by hour of day."""
    return intervals.anomaly_summary(_scored_intervals(spark, data_dir))


def top_interval_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five anomalous intervals with the most requests."""
    return intervals.top_anomalies(_scored_intervals(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalies into surges and drops, with the broadcasts that started in each."""
    return intervals.group_anomaly_episodes(
        _scored_intervals(spark, data_dir), tv_schedule(spark, data_dir)
    )


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing IP, URL and user agent for each anomalous interval."""
    return intervals.top_anomaly_contributors(
        site_hits(spark, data_dir), _scored_intervals(spark, data_dir)
    )


def forest_train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all intervals with a saved isolation forest trained with the latest day held out."""
    run = train_then_score(
        spark, table_path(data_dir, "site_hits"), new_folder(spark, "forest")
    )
    return run.result.drop("bot_ratio", "bot_count", "human_count")


def clipped_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier intervals for each hour of day using iterative three-sigma clipping."""
    return intervals.clip_by_hour_of_day(site_hits(spark, data_dir))


def release_anomaly_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in any column on tracker release days, using earlier files as the baseline."""
    baseline_dir = new_folder(spark, "baseline")
    output_dir = new_folder(spark, "release-search")
    facets.search_history(site_hits(spark, data_dir), baseline_dir)
    events_path = table_path(data_dir, "release_hits")
    return search_new_files(spark, events_path, baseline_dir, output_dir).result
