"""Readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitwatch.sources import schemas


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of part files."""
    return f"{data_dir}/{table_name}.parquet"


def site_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined daily event files, including each row's source file name."""
    return spark.read.schema(schemas.SITE_HITS).parquet(
        table_path(data_dir, "site_hits")
    )


def hit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed archive, with one row per delivery."""
    return spark.read.schema(schemas.HIT_FEED).parquet(table_path(data_dir, "hit_feed"))


def legacy_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy daily event files, inferring their schema."""
    return spark.read.parquet(table_path(data_dir, "legacy_hits"))


def tv_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the TV schedule, with one row per source CSV record."""
    return spark.read.schema(schemas.TV_SCHEDULE).parquet(
        table_path(data_dir, "tv_schedule")
    )


def schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a later delivery of the TV schedule as raw CSV lines with line numbers."""
    path = table_path(data_dir, "schedule_lines")
    return spark.read.schema(schemas.SCHEDULE_LINES).parquet(path)
