"""Summarise device usage and detect multi-device sessions and conflicting device flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, hour, when

from hitwatch.functions.devices import (
    DEVICE_FLAGS,
    is_device_unknown,
    count_distinct_devices,
    count_device_flags,
    uses_device,
)
from hitwatch.operators.skew import lookup_join
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import stage


def find_device_flag_conflicts(events: DataFrame) -> DataFrame:
    """Return rows with multiple device flags set, adding the flag count as ``true_flags``."""
    return events.withColumn("true_flags", count_device_flags()).where(
        col("true_flags") > 1
    )


def aggregate_session_devices(
    events: DataFrame, per: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate device usage by session and the ``per`` keys. Null sessions form their own group."""
    return events.groupBy(*per, col(SESSION).alias("session_id")).agg(
        *(uses_device(device).alias(f"uses_{device}") for device in DEVICE_FLAGS),
        count_distinct_devices().alias("device_count"),
        count("*").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(count_device_flags()).alias("true_flags"),
        count_if(count_device_flags() > 1).alias("conflict_rows"),
        bool_or(is_device_unknown()).alias("has_unknown"),
    )


def _is_multi_device() -> Column:
    return col("session_id").isNotNull() & (col("device_count") > 1)


def find_multi_device_sessions(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return sessions that use more than one device."""
    sessions = aggregate_session_devices(events, per).where(_is_multi_device())
    return sessions.drop("true_flags", "conflict_rows", "has_unknown")


def mark_multi_device(events: DataFrame) -> DataFrame:
    """Flag whether each row's session is multi-device under two definitions.

    ``multi_by_types`` means multiple distinct devices. ``multi_by_flags`` means multiple true flags
    in total, which holds for nearly every multi-row session; it is included for comparison.
    """
    flags = {
        "multi_by_types": col("device_count") > 1,
        "multi_by_flags": col("true_flags") > 1,
    }
    sessions = stage(
        aggregate_session_devices(events.where(col(SESSION).isNotNull()))
        .withColumns(flags)
        .select(col("session_id").alias(SESSION), "requests", *flags)
    )
    joined = lookup_join(events, sessions, SESSION, weight="requests", how="left")
    return joined.select(*events.columns, *flags).fillna(False, list(flags))


def device_usage(events: DataFrame, per: Sequence[str] = ("file_name",)) -> DataFrame:
    """Compute the share of sessions using each device, multiple devices and an unknown device.

    A session counts towards every device it uses, so the shares may sum to more than 1.
    """
    has_session = col("session_id").isNotNull()
    segments = {device: col(f"uses_{device}") for device in DEVICE_FLAGS}
    segments |= {"multi": _is_multi_device(), "null": col("has_unknown")}
    multi_device_rows = F.sum(when(_is_multi_device(), col("requests")).otherwise(0))
    return (
        aggregate_session_devices(events, per)
        .groupBy(*per)
        .agg(
            count("session_id").alias("sessions"),
            *(
                avg(when(has_session, in_segment.cast("int"))).alias(f"{name}_share")
                for name, in_segment in segments.items()
            ),
            multi_device_rows.alias("multi_device_rows"),
            (F.sum("requests") - multi_device_rows).alias("single_device_rows"),
            F.sum("conflict_rows").alias("conflict_rows"),
        )
    )


def count_sessions_by_hour(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count distinct active sessions per hour of day, in total and by device."""
    timestamped_events = events.where(col("ts").isNotNull())
    has_session = col("session_id").isNotNull()
    return (
        aggregate_session_devices(timestamped_events, [*per, hour("ts").alias("hour")])
        .groupBy(*per, "hour")
        .agg(
            count("session_id").alias("sessions"),
            *(
                count_if(has_session & col(f"uses_{device}")).alias(
                    f"{device}_sessions"
                )
                for device in DEVICE_FLAGS
            ),
        )
    )
