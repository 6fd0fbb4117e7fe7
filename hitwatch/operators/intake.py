"""Validate and normalize event files during ingestion."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    minute,
    to_date,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.functions.devices import DEVICE_FLAGS
from hitwatch.functions.parsing import parse_event_timestamp
from hitwatch.sources.layouts import conform, has_string_timestamps
from hitwatch.sources.schemas import EVENT, SESSION, VISITOR


def parse_event_time() -> Column:
    """Parse ``ts``, returning null unless it is a timestamp or a string in the strict format."""
    return parse_event_timestamp(col("ts").cast("string"))


def _with_parsed_time(rows: DataFrame) -> DataFrame:
    is_missing = coalesce(col("ts").cast("string") == "", lit(True))
    parsed_df = rows.withColumns({"time": parse_event_time(), "is_missing": is_missing})
    return parsed_df.withColumn("is_bad", ~col("is_missing") & col("time").isNull())


def validate_file_timestamps(rows: DataFrame) -> DataFrame:
    """Summarize string ``ts`` values per file: missing and invalid counts, and the valid range.

    A file is ``accepted`` unless a timestamp fails to parse. Null or empty values are allowed.
    """
    return (
        _with_parsed_time(rows)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_if("is_missing").alias("missing_ts"),
            count_if("is_bad").alias("bad_ts"),
            (~bool_or("is_bad")).alias("accepted"),
            F.min("time").alias("first_ts"),
            F.max("time").alias("last_ts"),
        )
    )


def bad_times(rows: DataFrame) -> DataFrame:
    """Count the occurrences of each unparseable ``ts`` value per file."""
    by_invalid_value = (
        _with_parsed_time(rows)
        .where("is_bad")
        .groupBy("file_name", col("ts").alias("bad_value"))
    )
    return by_invalid_value.agg(count("*").alias("records"))


def normalized(source: str, rows: DataFrame) -> DataFrame:
    """Normalize rows from any source layout to the analytics schema.

    Adds date and time parts, renames columns and fills null flags. String timestamps must be in the
    strict format. ``raw_ts`` preserves the original value for rows whose ``ts`` parses to null.
    """
    derived_columns: dict[str, list[Column]] = {
        "ts": [
            col("ts"),
            to_date("ts").alias("date"),
            hour("ts").alias("hour"),
            minute("ts").alias("minute"),
        ],
        "ua_is_bot": [is_tagged().alias("is_bot")],
        SESSION: [col(SESSION).alias("session_id")],
        VISITOR: [col(VISITOR).alias("user_id")],
        **{
            flag: [coalesce(flag, lit(False)).alias(flag)]
            for flag in DEVICE_FLAGS.values()
        },
    }
    columns = [
        column
        for name in EVENT.names
        for column in derived_columns.get(name, [col(name)])
    ]
    ts_override = (
        {"ts": parse_event_time()} if has_string_timestamps(rows.schema) else {}
    )
    conformed_df = conform(
        rows.withColumns({"raw_ts": col("ts").cast("string"), **ts_override})
    )
    return conformed_df.select(
        lit(source).alias("source"), "file_name", *columns, "raw_ts"
    )


def count_rows_by_table(tables: Mapping[str, DataFrame], per: Column) -> DataFrame:
    """Count rows grouped by ``per``, with one count column for each table in ``tables``."""
    labeled_dfs = (
        df.select(per, lit(name).alias("table")) for name, df in tables.items()
    )
    combined_df = reduce(DataFrame.union, labeled_dfs)
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return combined_df.groupBy(combined_df.columns[0]).agg(*counts)
