"""Queries for ingestion, cleaning and incrementally updated tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import backfill, incremental, ingest, schedule
from hitwatch.jobs.run import JobRun
from hitwatch.operators import cleaning, health
from hitwatch.sources import catalog
from hitwatch.sources.events import file_names
from hitwatch.sources.layouts import conform
from hitwatch.sources.workspace import new_folder


def clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and filter out tagged bots."""
    events_path = catalog.table_path(data_dir, "site_hits")
    return ingest.clean_events(spark, events_path, new_folder(spark, "clean")).result


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each daily file for duplicates, late rows and null keys."""
    return cleaning.audit_files(catalog.site_hits(spark, data_dir))


def column_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's fill rate in each current and legacy file with its median."""
    legacy = conform(catalog.legacy_hits(spark, data_dir))
    return health.fill_rate_drift(
        catalog.site_hits(spark, data_dir).unionByName(legacy)
    )


def feed_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's late and early feed records at several tolerances."""
    return health.tolerance_sweep(catalog.hit_feed(spark, data_dir))


def legacy_file_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy files are accepted, with counts of missing and invalid timestamps."""
    legacy = catalog.legacy_hits(spark, data_dir)
    return ingest.accept_legacy_files(legacy, new_folder(spark, "legacy")).result


def mixed_layout_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize current and legacy files into one table with a common schema."""
    sources = {
        "site_hits": catalog.site_hits(spark, data_dir),
        "legacy_hits": catalog.legacy_hits(spark, data_dir),
    }
    return ingest.normalize_layouts(sources, new_folder(spark, "normalized")).result


def feed_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into an event store loaded from the daily files and return counts per date."""
    store_dir = new_folder(spark, "event-store")
    ingest.merge_into_store(catalog.site_hits(spark, data_dir), store_dir)
    return ingest.merge_into_store(catalog.hit_feed(spark, data_dir), store_dir).result


def schedule_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each schedule CSV line into typed columns, or report why it failed to parse."""
    lines = catalog.schedule_lines(spark, data_dir)
    return schedule.load_delivery(lines, new_folder(spark, "schedule")).result


def schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored schedule and return each slot with the action taken."""
    store_dir = new_folder(spark, "schedule-store")
    schedule.start_store(catalog.tv_schedule(spark, data_dir), store_dir)
    return schedule.apply_delivery(
        catalog.schedule_lines(spark, data_dir), store_dir
    ).result


def daily_detector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four detectors and count their findings in each daily file."""
    events = catalog.site_hits(spark, data_dir)
    return backfill.backfill(events, new_folder(spark, "backfill")).result


def minute_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily files into the per-minute page view table and return it."""
    events = catalog.site_hits(spark, data_dir)
    table_dir = new_folder(spark, "minutes")
    return _backfill_then_increment(incremental.update_minute_table, events, table_dir)


def bot_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily files into the bot register and return the flagged IPs."""
    events = catalog.site_hits(spark, data_dir)
    table_dir = new_folder(spark, "bot-register")
    return _backfill_then_increment(incremental.update_bot_register, events, table_dir)


def _backfill_then_increment(
    update: Callable[..., JobRun], events: DataFrame, table_dir: str
) -> DataFrame:
    """Backfill all but the latest file, then load that file as an incremental update."""
    files = file_names(events)
    update(events, table_dir, files[:-1])
    return update(events, table_dir, files).result
