"""Queries for rows that have content metadata but no node ID."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs.content import (
    count_missing_node_ids,
    find_missing_node_ids,
    recover_node_ids,
)
from hitwatch.operators import content
from hitwatch.sources.catalog import legacy_hits, site_hits, table_path
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import new_folder


def missing_node_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a populated content column but no node ID."""
    events_path = table_path(data_dir, "site_hits")
    run = find_missing_node_ids(spark, events_path, new_folder(spark, "missing-nodes"))
    return run.result.select(
        "file_name", "ts", "event", "ip", SESSION, *content.CONTENT_COLUMNS
    )


def missing_node_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per content column among rows missing a node ID."""
    return content.count_populated_by_column(
        content.problem_rows(site_hits(spark, data_dir))
    )


def missing_node_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five URLs most often missing a node ID."""
    pages = site_hits(spark, data_dir).select("node_id", "url")
    return content.top_urls(content.problem_rows(pages))


def legacy_missing_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing node IDs per legacy file, using the content columns in the legacy schema."""
    run = count_missing_node_ids(
        legacy_hits(spark, data_dir), new_folder(spark, "missing-nodes")
    )
    return run.result.withColumnRenamed("with_main_rubric_id", "with_rubric")


def node_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing node IDs can be recovered from other rows with the same URL."""
    events_path = table_path(data_dir, "site_hits")
    return recover_node_ids(
        spark, events_path, new_folder(spark, "node-recovery")
    ).result
