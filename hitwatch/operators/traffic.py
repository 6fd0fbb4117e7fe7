"""Daily, hourly and night-time traffic reports, and their heavy-hitter IPs.

In this module, any non-zero tag marks a row as a bot. Reports are built from per-IP counts, which
are partially aggregated before the shuffle, so high-volume IPs do not cause skew.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    date_sub,
    expr,
    greatest,
    grouping,
    lit,
    make_dt_interval,
    minute,
    row_number,
    stack,
    to_date,
    try_divide,
    when,
)

from hitwatch.functions.bots import REQUEST_THRESHOLD, has_any_tag
from hitwatch.functions.clock import validate_hour, within_hours
from hitwatch.operators.ranking import top
from hitwatch.operators.skew import lookup_join
from hitwatch.sources.workspace import Staged

# The night runs from 00:00:00 to 07:59:59.
NIGHT_START, NIGHT_END = 0, 7


def is_night(start_hour: int = NIGHT_START, end_hour: int = NIGHT_END) -> Column:
    """Return a predicate for ``ts`` falling within the night hours, both ends inclusive."""
    return within_hours("ts", start_hour, end_hour)


def is_in_hour(date: datetime.date, hour: int) -> Column:
    """Return a predicate for ``ts`` falling within the given date and hour."""
    start = lit(f"{date.isoformat()} {validate_hour(hour):02}:00:00").cast(
        "timestamp_ntz"
    )
    return (col("ts") >= start) & (col("ts") < start + expr("INTERVAL 1 HOUR"))


def hourly_ip_counts(events: DataFrame) -> DataFrame:
    """Count ``requests`` and ``bots`` per ``ip``, ``date`` and ``hour``, including null keys."""
    grouped = events.groupBy(
        "ip", to_date("ts").alias("date"), F.hour("ts").alias("hour")
    )
    return grouped.agg(
        F.count("*").alias("requests"), count_if(has_any_tag()).alias("bots")
    )


def ip_request_counts(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``requests`` and ``bots`` per ``ip`` and ``extra_keys``, with no hourly breakdown."""
    grouped = events.groupBy("ip", *extra_keys)
    return grouped.agg(
        F.count("*").alias("requests"), count_if(has_any_tag()).alias("bots")
    )


def roll_up_hourly_counts(counts: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_ip_counts` to the per-IP totals of :func:`ip_request_counts`."""
    return counts.groupBy("ip").agg(
        *(F.sum(name).alias(name) for name in ("requests", "bots"))
    )


def traffic_profile(hourly_counts: DataFrame) -> DataFrame:
    """Aggregate traffic in ``total``, per ``date`` and per ``hour`` of day, labelled by ``level``.

    Rows with a null timestamp count only toward the total, which is returned even for empty input.
    """
    zero_row = hourly_counts.sparkSession.sql("SELECT 0L AS requests, 0L AS bots")
    level = (
        when(grouping("date") == 0, "date")
        .when(grouping("hour") == 0, "hour")
        .otherwise("total")
    )
    return (
        hourly_counts.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("day", col("date"))
        .groupingSets([[], ["date"], ["hour"]], "date", "hour")
        .agg(
            level.alias("level"),
            F.sum("requests").alias("requests"),
            count_distinct("ip").alias("unique_ips"),
            F.sum("bots").alias("bots"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .where("level = 'total' OR date IS NOT NULL OR hour IS NOT NULL")
        .select(
            "level",
            "date",
            "hour",
            "requests",
            "unique_ips",
            "bots",
            (col("requests") - col("bots")).alias("humans"),
            try_divide("bots", "requests").alias("bot_share"),
            "first_date",
            "last_date",
        )
    )


def top_addresses(ip_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` IPs by ``requests``."""
    non_null_ips = ip_counts.where(col("ip").isNotNull()).select("ip", "requests")
    return top(non_null_ips, n, by="requests", ties="ip")


def filter_heavy_hitters(
    ip_counts: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Keep rows where an IP's bot or human request count exceeds ``threshold``."""
    max_status_count = greatest("bots", col("requests") - col("bots"))
    return ip_counts.where(col("ip").isNotNull() & (max_status_count > threshold))


def heavy_hitters(
    ip_counts: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Unpivot the counts by bot status (``is_bot``) and keep those above ``threshold``."""
    status_counts = stack(
        lit(2), lit(True), col("bots"), lit(False), col("requests") - col("bots")
    )
    keys = [name for name in ip_counts.columns if name not in ("requests", "bots")]
    return (
        ip_counts.where(col("ip").isNotNull())
        .select(*keys, status_counts.alias("is_bot", "requests"))
        .where(col("requests") > threshold)
    )


def summarise_heavy_hitters(hitters: DataFrame) -> DataFrame:
    """Return the heavy hitter count and their mean and maximum requests per bot status."""
    return hitters.groupBy("is_bot").agg(
        F.count("*").alias("hitters"),
        avg("requests").alias("avg_requests"),
        F.max("requests").alias("max_requests"),
    )


def heavy_hitter_rows(events: DataFrame, heavy_hitter_ips: Staged) -> DataFrame:
    """Return the key columns of all events from ``heavy_hitter_ips``, regardless of bot status."""
    ip_events = events.where(col("ip").isNotNull()).select(
        "ts", "ip", "ua_is_bot", "ua_header"
    )
    return lookup_join(ip_events, heavy_hitter_ips, "ip", weight="requests").select(
        "ts",
        "ip",
        has_any_tag().alias("is_bot"),
        F.hour("ts").alias("hour"),
        minute("ts").alias("minute"),
        "ua_header",
    )


def find_night_heavy_hitters(
    events: DataFrame,
    threshold: int = REQUEST_THRESHOLD,
    start_hour: int = NIGHT_START,
    end_hour: int = NIGHT_END,
) -> DataFrame:
    """Find heavy hitters across all nights combined, with the night-time share of their traffic."""
    night_count = count_if(is_night(start_hour, end_hour))
    return (
        events.where(col("ip").isNotNull() & col("ts").isNotNull())
        .groupBy("ip", has_any_tag().alias("is_bot"))
        .agg(
            night_count.alias("requests"),
            (night_count / F.count("*")).alias("night_share"),
        )
        .where(col("requests") > threshold)
    )


def recurring_heavy_hitters(
    night_events: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Summarise each IP's heavy-hitter nights, including its longest consecutive streak."""
    nightly_counts = ip_request_counts(night_events, to_date("ts").alias("date"))
    night_number = row_number().over(Window.partitionBy("ip").orderBy("date"))
    return (
        filter_heavy_hitters(nightly_counts, threshold)
        .withColumn("streak", date_sub("date", night_number))
        .withColumn(
            "streak_length", F.count("*").over(Window.partitionBy("ip", "streak"))
        )
        .groupBy("ip")
        .agg(
            F.count("*").alias("heavy_nights"),
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            F.max("streak_length").alias("longest_streak"),
            F.sum("requests").alias("requests"),
        )
    )


def _with_hour_start(hourly_counts: DataFrame) -> DataFrame:
    start = col("date").cast("timestamp_ntz") + make_dt_interval(hours="hour")
    return hourly_counts.where(col("date").isNotNull()).withColumn("hour_start", start)


def hourly_overview(
    hourly_counts: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Summarise requests, unique IPs, bots and heavy hitters for each hourly bucket."""
    has_ip = col("ip").isNotNull()
    humans = col("requests") - col("bots")
    num_hitters = sum(
        count_if(has_ip & (count > threshold)) for count in (col("bots"), humans)
    )
    return (
        _with_hour_start(hourly_counts)
        .groupBy("hour_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("ip").alias("unique_ips"),
            F.sum("bots").alias("bots"),
            (F.sum("bots") / F.sum("requests")).alias("bot_share"),
            try_divide(F.sum("requests"), F.count("ip")).alias("requests_per_ip"),
            num_hitters.alias("heavy_hitters"),
        )
    )


def top_ips_per_hour(hourly_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` IPs per hourly bucket, with ``is_bot`` set if any request is tagged."""
    non_null_ips = _with_hour_start(hourly_counts).where(col("ip").isNotNull())
    return top(non_null_ips, n, by="requests", ties="ip", per=["hour_start"]).select(
        "hour_start", "ip", "place", "requests", (col("bots") > 0).alias("is_bot")
    )
