"""Per-session metrics combined into one table for triage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from hitwatch.functions.bots import (
    REQUEST_THRESHOLD,
    has_suspicious_user_agent,
    is_tagged,
)
from hitwatch.functions.devices import DEVICE_FLAGS, count_distinct_devices
from hitwatch.operators import page_order
from hitwatch.operators.bots import drop_null_ips, flag_high_volume_ips
from hitwatch.operators.content import lacks_node_id
from hitwatch.operators.traffic import is_night
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import stage


def session_scorecard(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Count rows, night rows, devices, bot rows, missing content IDs and order breaks per session.

    Events are pre-aggregated by session and IP before the join with high-volume IPs.
    """
    has_bot_signal = col("ip").isNotNull() & (is_tagged() | has_suspicious_user_agent())
    pair_counts = stage(
        events.groupBy(col(SESSION).alias("session_id"), "ip").agg(
            count("*").alias("requests"),
            count_if(is_night()).alias("night_rows"),
            count_if(has_bot_signal).alias("marked_rows"),
            count_if(lacks_node_id(events)).alias("missing_nodes"),
            *(bool_or(flag).alias(flag) for flag in DEVICE_FLAGS.values()),
        )
    ).rows
    ip_counts = (
        drop_null_ips(pair_counts)
        .groupBy("ip")
        .agg(F.sum("requests").alias("requests"))
    )
    bot_rows = when(col("is_heavy"), col("requests")).otherwise(col("marked_rows"))
    sessions = (
        flag_high_volume_ips(
            pair_counts.where(col("session_id").isNotNull()), ip_counts, threshold
        )
        .groupBy("session_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("night_rows").alias("night_rows"),
            count_distinct_devices().alias("device_count"),
            F.sum(bot_rows).alias("bot_rows"),
            F.sum("missing_nodes").alias("missing_nodes"),
        )
    )
    order_breaks = page_order.order_breaks_per_session(events)
    return sessions.join(order_breaks, "session_id", "left").fillna(0, "order_breaks")
