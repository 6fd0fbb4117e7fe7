"""Detect bots that have no bot tag.

A row is *tagged* if its bot tag is greater than 0. An untagged row is *hidden* if its IP has more
than ``threshold`` rows in total or its user agent is suspicious. All other rows are *human*. Rows
with a null IP are excluded from all metrics.

Most metrics are derived from a single per-IP aggregation (:func:`build_ip_profiles`). The counts
are joined back to the events only when row-level classification is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hour,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from hitwatch.functions import parsing
from hitwatch.functions.bots import (
    REQUEST_THRESHOLD,
    extract_bot_keyword,
    has_any_tag,
    has_suspicious_user_agent,
    is_confirmed_bot,
    is_tagged,
)
from hitwatch.functions.clock import bin_start
from hitwatch.functions.networks import network
from hitwatch.operators.ranking import top
from hitwatch.operators.series import TOP_PEAKS, is_page_view
from hitwatch.operators.skew import lookup_join
from hitwatch.operators.traffic import is_night
from hitwatch.sources.workspace import Staged, stage

SWEEP_THRESHOLDS = (25, 50, 100, 200, 500, 1000)


def drop_null_ips(events: DataFrame) -> DataFrame:
    """Drop rows with a null IP. Empty strings are kept."""
    return events.where(col("ip").isNotNull())


def count_requests_by_ip(events: DataFrame) -> DataFrame:
    """Return the row count for each ``ip`` as ``requests``."""
    return drop_null_ips(events).groupBy("ip").agg(count("*").alias("requests"))


def build_ip_profiles(events: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate bot signals by IP and any extra grouping keys.

    ``suspicious_rows`` counts untagged rows with a suspicious user agent. Suspicious and tagged
    rows are both *marked*: they count as bot rows regardless of the IP's request volume.
    """
    flagged = drop_null_ips(events).withColumns(
        {"tagged": is_tagged(), "marked": is_tagged() | has_suspicious_user_agent()}
    )
    marked_ts = when(col("marked"), col("ts"))
    return flagged.groupBy("ip", *extra_keys).agg(
        count("*").alias("requests"),
        count_if("tagged").alias("tagged_rows"),
        count_if(col("marked") & ~col("tagged")).alias("suspicious_rows"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min(marked_ts).alias("first_marked"),
        F.max(marked_ts).alias("last_marked"),
    )


def merge_ip_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Roll up profiles grouped by extra keys into one profile per IP."""
    return partial_profiles.groupBy("ip").agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "tagged_rows", "suspicious_rows")
        ),
        *(F.min(name).alias(name) for name in ("first_seen", "first_marked")),
        *(F.max(name).alias(name) for name in ("last_seen", "last_marked")),
    )


def hidden_rows(is_high_volume: Column) -> Column:
    """Count a profile's hidden rows: all untagged rows if high-volume, else only suspicious ones."""
    untagged = col("requests") - col("tagged_rows")
    return when(is_high_volume, untagged).otherwise(col("suspicious_rows"))


def filter_bot_ips(
    profiles: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Return the profiles of IPs with at least one tagged or hidden row."""
    return profiles.where(
        col("tagged_rows") + hidden_rows(col("requests") > threshold) > 0
    )


def flag_bots(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD, counts: Staged | None = None
) -> DataFrame:
    """Add ``request_count``, ``suspicious_ua``, ``is_hidden_bot`` and ``is_bot`` to each row.

    ``is_bot`` covers tagged and hidden rows. Rows with a null IP have no count and are classified
    by tag and user agent. Pass already staged ``ip`` and ``requests`` columns as ``counts`` to
    reuse them; the result is then limited to those IPs.
    """
    how = "inner" if counts else "left"
    counts = counts or stage(count_requests_by_ip(events))
    counts = counts.select("ip", col("requests").alias("request_count"))
    with_counts = lookup_join(events, counts, "ip", weight="request_count", how=how)
    is_high_volume = coalesce(col("request_count") > threshold, lit(False))
    has_bot_signal = is_high_volume | col("suspicious_ua")
    return (
        with_counts.select(*events.columns, "request_count")
        .withColumn("suspicious_ua", has_suspicious_user_agent())
        .withColumn("is_hidden_bot", ~is_tagged() & has_bot_signal)
        .withColumn("is_bot", is_tagged() | has_bot_signal)
    )


def flag_high_volume_ips(
    df: DataFrame, ip_counts: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Add ``is_heavy``, which is true if the row's ``ip`` has more than ``threshold`` requests."""
    high_volume_ips = stage(ip_counts.where(col("requests") > threshold))
    counts = high_volume_ips.select("ip", col("requests").alias("_requests"))
    joined = lookup_join(df, counts, "ip", weight="_requests", how="left")
    return joined.withColumn("is_heavy", col("_requests").isNotNull()).drop("_requests")


def top_bots(
    profiles: DataFrame, threshold: int = REQUEST_THRESHOLD, n: int = 10
) -> DataFrame:
    """Return the top ``n`` bot IPs by total requests, with the time range of their bot rows."""
    is_high_volume = col("requests") > threshold
    bots = filter_bot_ips(profiles, threshold).select(
        "ip",
        col("requests").alias("total_requests"),
        when(is_high_volume, col("first_seen"))
        .otherwise(col("first_marked"))
        .alias("first_seen"),
        when(is_high_volume, col("last_seen"))
        .otherwise(col("last_marked"))
        .alias("last_seen"),
        (hidden_rows(is_high_volume) > 0).alias("is_hidden"),
    )
    return top(bots, n, by="total_requests", ties="ip").select(
        "ip", "place", *bots.columns[1:]
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _class_counts(is_high_volume: Column) -> list[Column]:
    return [
        _sum_or_zero(
            col("requests") - col("tagged_rows") - hidden_rows(is_high_volume)
        ).alias("humans"),
        _sum_or_zero("tagged_rows").alias("tagged"),
        _sum_or_zero(hidden_rows(is_high_volume)).alias("hidden"),
    ]


def summarise_detections(
    profiles: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Return one row with the date range, IP count and human, tagged and hidden row counts."""
    return profiles.agg(
        _sum_or_zero("requests").alias("records"),
        to_date(F.min("first_seen")).alias("first_date"),
        to_date(F.max("last_seen")).alias("last_date"),
        count("*").alias("unique_ips"),
        *_class_counts(col("requests") > threshold),
    ).withColumns(
        {
            "bot_share": try_divide(col("tagged") + col("hidden"), "records"),
            "hidden_share": try_divide("hidden", "records"),
        }
    )


def rows_per_hour(hourly_profiles: DataFrame) -> DataFrame:
    """Sum requests by hour of day across all dates, from IP profiles grouped by ``hour``."""
    valid_profiles = hourly_profiles.where(col("hour").isNotNull())
    return valid_profiles.groupBy("hour").agg(F.sum("requests").alias("requests"))


def count_classes_by_hour(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Count human, tagged and hidden rows by hour of day in a single scan of the events."""
    is_high_volume = F.sum("requests").over(Window.partitionBy("ip")) > threshold
    return (
        build_ip_profiles(events, hour("ts").alias("hour"))
        .withColumn("is_heavy", is_high_volume)
        .where(col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.sum("requests").alias("requests"), *_class_counts(col("is_heavy")))
    )


def sweep_thresholds(
    profiles: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute hidden-bot metrics for each of the ``thresholds`` in a single pass."""

    def build_metrics(threshold: int) -> Column:
        is_high_volume = col("requests") > threshold
        hidden = hidden_rows(is_high_volume)
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_high_volume).alias("ips_over"),
            _sum_or_zero(hidden).alias("hidden_rows"),
            count_if(hidden > 0).alias("hidden_ips"),
            try_divide(F.sum(hidden), F.sum("requests")).alias("hidden_share"),
        )

    metrics = profiles.agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
    return metrics.select(inline("outcomes"))


def compute_detector_overlap(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Count IPs and requests for each observed combination of bot signals.

    This shows what each detector adds to the others and what would be missed without it.
    """
    signals = {
        "by_tag": bool_or(is_tagged()),
        "by_agent": bool_or(has_suspicious_user_agent()),
        "by_volume": count("*") > threshold,
        "by_night": count_if(is_night()) > threshold,
    }
    return (
        drop_null_ips(events)
        .groupBy("ip")
        .agg(
            count("*").alias("requests"),
            *(signal.alias(name) for name, signal in signals.items()),
        )
        .groupBy(*signals)
        .agg(count("*").alias("addresses"), F.sum("requests").alias("requests"))
    )


def find_high_volume_networks(
    profiles: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Find networks whose low-volume IPs collectively exceed ``threshold``.

    A bot that rotates IPs and clears its cookies often stays within one network.
    ``quiet_requests`` counts the rows of IPs at or below the threshold. Only these rows qualify a
    network, because a single high-volume IP says nothing about the other IPs in it.
    """
    requests = col("requests")
    return (
        profiles.groupBy(network("ip").alias("network"))
        .agg(
            count("*").alias("addresses"),
            F.sum(requests).alias("requests"),
            F.sum("tagged_rows").alias("tagged_rows"),
            F.sum(when(requests <= threshold, requests).otherwise(0)).alias(
                "quiet_requests"
            ),
        )
        .where(col("network").isNotNull() & (col("quiet_requests") > threshold))
    )


def summarise_suspicious_user_agents(events: DataFrame) -> DataFrame:
    """Count total requests, untagged requests and distinct IPs per suspicious user agent."""
    return (
        events.where(has_suspicious_user_agent())
        .groupBy("ua_header")
        .agg(
            extract_bot_keyword().alias("keyword"),
            count("*").alias("requests"),
            count_if(~is_tagged()).alias("untagged_requests"),
            count_distinct("ip").alias("unique_ips"),
        )
    )


def compare_tag_interpretations(df: DataFrame) -> DataFrame:
    """Compare three interpretations of each raw ``ua_is_bot`` value, integer or string.

    A truthiness check treats any non-empty string as a bot, even ``0`` or ``False``, which is why
    the detectors parse string tags as numbers first.
    """
    tag = col("ua_is_bot")
    if isinstance(df.schema["ua_is_bot"].dataType, StringType):
        numeric_tag = parsing.parse_decimal(tag)
        is_truthy = coalesce(tag != "", lit(False))
    else:
        numeric_tag, is_truthy = tag, has_any_tag()
    tag_counts = (
        df.groupBy(tag)
        .agg(count("*").alias("records"))
        .withColumn("number", numeric_tag)
    )
    return tag_counts.select(
        tag.cast("string").alias("raw_value"),
        "records",
        is_tagged("number").alias("by_number"),
        is_confirmed_bot("number").alias("by_equals_one"),
        is_truthy.alias("by_truth"),
    )


def count_classes_by_minute(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD
) -> DataFrame:
    """Count human, tagged and hidden page views per minute."""
    views = drop_null_ips(events.where(is_page_view())).select(
        "ip",
        bin_start("ts", "1 minute").alias("ts"),
        is_tagged().alias("is_tagged"),
        has_suspicious_user_agent().alias("is_suspicious"),
    )
    is_untagged = ~col("is_tagged")
    has_bot_signal = col("is_heavy") | col("is_suspicious")
    return (
        flag_high_volume_ips(views, count_requests_by_ip(events), threshold)
        .groupBy("ts")
        .agg(
            count("*").alias("requests"),
            count_if(is_untagged & ~has_bot_signal).alias("humans"),
            count_if("is_tagged").alias("tagged"),
            count_if(is_untagged & has_bot_signal).alias("hidden"),
        )
    )


def compare_peaks(
    events: DataFrame, threshold: int = REQUEST_THRESHOLD, n: int = TOP_PEAKS
) -> DataFrame:
    """Return the top ``n`` minutes by total and by human page views, each with both ranks.

    Each rank is the count of minutes ordered at or before the peak, which avoids a global sort.
    """
    minutes = stage(count_classes_by_minute(events, threshold)).rows
    top_minutes = [
        minutes.orderBy(desc(metric), "ts").limit(n)
        for metric in ("requests", "humans")
    ]
    peaks = top_minutes[0].union(top_minutes[1]).agg(collect_set(struct("*"))).scalar()

    def rank_by(metric: str) -> Column:
        peak_value = col(f"peak.{metric}")
        value = col(metric)
        return count_if(
            (value > peak_value)
            | ((value == peak_value) & (col("ts") <= col("peak.ts")))
        )

    return (
        minutes.withColumn("finalists", peaks)
        .withColumn("peak", explode("finalists"))
        .groupBy("peak")
        .agg(
            rank_by("requests").alias("place_all"),
            rank_by("humans").alias("place_human"),
        )
        .select("peak.*", "place_all", "place_human")
    )
