"""Load CSV deliveries and upsert them into the broadcast schedule table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from hitwatch.concurrency import run_concurrently
from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.sources.exports import write_parquet
from hitwatch.sources.schedule import (
    SLOT_KEYS,
    parse_schedule_lines,
    open_schedule_table,
)
from hitwatch.sources.workspace import stage

DETAIL_COLUMNS = ["dur", "title", "event_type"]


def load_delivery(lines: DataFrame, output_dir: str) -> JobRun:
    """Write a delivery's valid lines to a schedule table and quarantine the rest."""
    parsed = stage(parse_schedule_lines(lines)).rows
    is_valid = col("status") == "ok"
    tables = {
        "schedule": parsed.where(is_valid).drop("raw_line", "status"),
        "quarantine": parsed.where(~is_valid).select("line_no", "raw_line", "status"),
    }
    run_ts = make_run_timestamp()
    return finish(
        parsed.drop("raw_line"),
        writes={
            name: partial(write_parquet, df, f"{output_dir}/{name}_{run_ts}")
            for name, df in tables.items()
        },
    )


def start_store(schedule: DataFrame, store_dir: str) -> JobRun:
    """Overwrite the schedule table with the latest listing per slot (channel and start time)."""
    table = open_schedule_table(schedule.sparkSession, store_dir)
    quarantine_path = f"{store_dir}/rows_without_slot_{make_run_timestamp()}"
    run_concurrently(
        schedule.sparkSession,
        {
            "slots": partial(table.replace, _get_latest_listings(schedule)),
            "set_aside": partial(
                write_parquet, schedule.where(~_has_slot_key()), quarantine_path
            ),
        },
    )
    return finish(
        table.read(), written={"slots": table.path, "set_aside": quarantine_path}
    )


def apply_delivery(lines: DataFrame, store_dir: str) -> JobRun:
    """Upsert a delivery into the schedule table and return each slot with its ``action``.

    The action is ``inserted``, ``updated`` or ``unchanged``; rows are never deleted. Lines that
    fail to parse or have no slot key are quarantined.
    """
    table = open_schedule_table(lines.sparkSession, store_dir)
    parsed = stage(parse_schedule_lines(lines)).rows
    existing = table.read()
    changes = _with_upsert_action(_get_latest_listings(parsed), existing).where(
        "action != 'unchanged'"
    )
    reason = when(col("status") == "ok", "no_slot").otherwise(col("status"))
    rejected = parsed.where(~_has_slot_key()).select(
        "line_no", "raw_line", reason.alias("status")
    )
    quarantine_path = f"{store_dir}/unusable_lines_{make_run_timestamp()}"
    run_concurrently(
        lines.sparkSession,
        {
            "slots": partial(table.add, changes.drop("action")),
            "set_aside": partial(write_parquet, rejected, quarantine_path),
        },
    )
    slots = _with_upsert_action(table.read(), existing)
    return finish(slots, written={"slots": table.path, "set_aside": quarantine_path})


def _has_slot_key() -> Column:
    return col("channel_id").isNotNull() & col("start_ts").isNotNull()


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    latest = max_by(struct(*DETAIL_COLUMNS), "line_no").alias("last")
    return (
        listings.where(_has_slot_key())
        .groupBy(*SLOT_KEYS)
        .agg(latest)
        .select(*SLOT_KEYS, "last.*")
    )


def _with_upsert_action(slots: DataFrame, existing: DataFrame) -> DataFrame:
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*DETAIL_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    old = existing.select(*SLOT_KEYS, struct(*DETAIL_COLUMNS).alias("old"))
    return slots.join(old, SLOT_KEYS, "left").select(
        *SLOT_KEYS, *DETAIL_COLUMNS, action.alias("action")
    )
