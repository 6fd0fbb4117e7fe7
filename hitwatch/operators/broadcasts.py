"""Correlate site traffic with the TV schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.functions.clock import MINUTE, SECOND, floor_to, from_micros, to_micros
from hitwatch.operators.extrema import NEIGHBOURS, local_minima
from hitwatch.operators.ranking import top
from hitwatch.operators.series import is_page_view, page_view_series
from hitwatch.operators.spans import MAX_SPAN_MICROS, range_join
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import stage

# The schedule's catch-all programme type ("other"), which is excluded from the popularity ranking.
UNRANKED_TYPES = ("Прочее",)
POPULAR_TYPE_COUNT = 10

SHOW_COLUMNS = ("title", "event_type", "channel_id")


def get_broadcast_intervals(schedule: DataFrame) -> DataFrame:
    """Return schedule rows with a start time and non-negative duration, adding interval bounds."""
    seconds = greatest(least("dur", lit(MAX_SPAN_MICROS // SECOND)), lit(0))
    return (
        schedule.where(col("start_ts").isNotNull() & (col("dur") >= 0))
        .withColumn("span_start", to_micros("start_ts"))
        .withColumn("span_end", col("span_start") + seconds * SECOND)
    )


def rank_programme_types(
    schedule: DataFrame,
    n: int = POPULAR_TYPE_COUNT,
    excluded_types: Sequence[str] = UNRANKED_TYPES,
) -> DataFrame:
    """Return the ``n`` most frequently scheduled programme types, which count as popular."""
    eligible = schedule.where(
        col("event_type").isNotNull() & ~col("event_type").isin(*excluded_types)
    )
    counts = eligible.groupBy("event_type").agg(count("*").alias("programmes"))
    return top(counts, n, by="programmes", ties="event_type")


def match_shows(points: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join each point to the broadcasts on air at its ``ts``, using inclusive bounds."""
    matches = range_join(points, get_broadcast_intervals(schedule), keep_unmatched=True)
    return matches.select(*points.columns, "line_no", *SHOW_COLUMNS)


def with_matched_shows(points: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``matched_shows`` to each point: the broadcasts on air, in schedule order."""
    show = struct("line_no", struct(*SHOW_COLUMNS).alias("show"))
    sorted_shows = sort_array(collect_list(when(col("line_no").isNotNull(), show)))
    matches = match_shows(points, schedule)
    return matches.groupBy(*points.columns).agg(
        sorted_shows["show"].alias("matched_shows")
    )


def classify_peaks(
    peaks: DataFrame, schedule: DataFrame, top_n_types: int = POPULAR_TYPE_COUNT
) -> DataFrame:
    """Add the number of broadcasts on air (``matches``) and a ``verdict`` to each peak.

    A peak is ``justified`` if any matching broadcast has a popular type, ``unmatched`` if nothing
    was on air and ``unjustified`` otherwise. The ``show_*`` columns describe the first matching
    broadcast of a popular type, in schedule order.
    """
    popular_types = rank_programme_types(schedule, top_n_types).select(
        "event_type", lit(True).alias("is_popular")
    )
    shows = get_broadcast_intervals(schedule).join(
        broadcast(popular_types), "event_type", "left"
    )
    peak_matches = (
        range_join(peaks, shows, keep_unmatched=True)
        .groupBy(*peaks.columns)
        .agg(
            count("line_no").alias("matches"),
            F.min(when(col("is_popular"), struct("line_no", *SHOW_COLUMNS))).alias(
                "show"
            ),
        )
    )
    verdict = (
        when(col("show").isNotNull(), "justified")
        .when(col("matches") == 0, "unmatched")
        .otherwise("unjustified")
    )
    return peak_matches.select(
        *peaks.columns,
        "matches",
        verdict.alias("verdict"),
        col("show.line_no").alias("show_line"),
        col("show.title").alias("show_title"),
        col("show.event_type").alias("show_type"),
        col("show.channel_id").alias("show_channel"),
    )


def match_drops_to_show_endings(
    events: DataFrame,
    schedule: DataFrame,
    widths_minutes: Sequence[int] = (1, 60),
    order: int = NEIGHBOURS,
) -> DataFrame:
    """Find local minima of page views at each bin width and count the broadcasts that just ended.

    ``shows_ended`` counts broadcasts with an end time in ``[bin start - width, bin start]``.
    """
    exploded_widths = explode(lit(list(widths_minutes))).alias("width_minutes")
    width = col("width_minutes").cast("bigint") * MINUTE
    series = (
        page_view_series(events)
        .select("*", exploded_widths)
        .groupBy(
            "width_minutes", from_micros(floor_to(to_micros("ts"), width)).alias("ts")
        )
        .agg(F.sum("requests").alias("requests"))
    )
    end = col("span_end")
    following_bins = sequence(floor_to(end - 1, width) + width, end + width, width)
    endings = (
        get_broadcast_intervals(schedule)
        .select("span_end", exploded_widths)
        .select("width_minutes", explode(following_bins).alias("bin"))
        .groupBy("width_minutes", from_micros(col("bin")).alias("ts"))
        .agg(count("*").alias("shows_ended"))
    )
    drops = local_minima(series, keys=["width_minutes"], order=order)
    return drops.join(endings, ["width_minutes", "ts"], "left").fillna(0, "shows_ended")


def compute_lift_by_type(minutes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute the ratio of on-air to off-air mean requests per minute for each programme type."""
    minutes = stage(minutes).rows
    on_air_totals = (
        range_join(minutes, get_broadcast_intervals(schedule))
        .select("event_type", "ts", "requests")
        .distinct()
        .groupBy("event_type")
        .agg(count("*").alias("minutes_on"), F.sum("requests").alias("requests_on"))
    )
    totals = struct(count("*").alias("minutes"), F.sum("requests").alias("requests"))
    mean_on = try_divide("requests_on", "minutes_on")
    mean_off = try_divide(
        col("all.requests") - col("requests_on"), col("all.minutes") - col("minutes_on")
    )
    return (
        schedule.where(col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(count("*").alias("programmes"))
        .join(on_air_totals, "event_type", "left")
        .fillna(0, ["minutes_on", "requests_on"])
        .withColumn("all", minutes.agg(totals).scalar())
        .withColumns(
            {"mean_on": mean_on, "mean_off": mean_off, "lift": mean_on / mean_off}
        )
        .select("event_type", "programmes", "minutes_on", "mean_on", "mean_off", "lift")
    )


def compute_audience_metrics(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count page views, bot views and exact distinct IPs and sessions during each broadcast.

    To avoid join fan-out, views are bucketed into time slots with a constant set of broadcasts on
    air. An IP or session is counted once per broadcast, in the slot where its previous slot is null
    or precedes the broadcast's start. Counts per slot pair therefore sum to exact distinct counts.
    """
    views = events.where(is_page_view() & col("ts").isNotNull()).select(
        to_micros("ts").alias("at"),
        is_tagged().alias("tagged"),
        "ip",
        col(SESSION).alias("id"),
    )
    shows = get_broadcast_intervals(schedule).select(
        "line_no", "span_start", "span_end"
    )
    slot_pairs = (
        _with_slot(views, shows)
        .unpivot(["slot", "tagged"], ["ip", "id"], "kind", "value")
        .groupBy("value", "kind", "slot")
        .agg(count("*").alias("views"), count_if("tagged").alias("bot_views"))
        .withColumn(
            "last",
            lag("slot").over(Window.partitionBy("value", "kind").orderBy("slot")),
        )
        .groupBy("kind", "slot", "last")
        .agg(
            F.sum("views").alias("views"),
            F.sum("bot_views").alias("bot_views"),
            count("value").alias("values"),
        )
        .withColumn("ts", from_micros(col("slot")))
    )
    is_ip = col("kind") == "ip"
    is_new = col("last").isNull() | (col("last") < col("span_start"))
    metrics = {
        "page_views": when(is_ip, col("views")),
        "bot_views": when(is_ip, col("bot_views")),
        "unique_ips": when(is_ip & is_new, col("values")),
        "sessions": when(~is_ip & is_new, col("values")),
    }
    show_metrics = (
        range_join(slot_pairs, shows)
        .groupBy("line_no")
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
    )
    scheduled_shows = schedule.select("line_no", *SHOW_COLUMNS)
    return scheduled_shows.join(show_metrics, "line_no", "left").fillna(
        0, list(metrics)
    )


def _with_slot(views: DataFrame, shows: DataFrame) -> DataFrame:
    """Add ``slot``: the latest half-hour boundary or programme change at or before ``at``."""
    width = 30 * MINUTE
    next_change = lead("change").over(Window.partitionBy("cell").orderBy("change"))
    slots = (
        shows.select(explode(array("span_start", col("span_end") + 1)).alias("change"))
        .withColumn("cell", floor_to(col("change"), width))
        .withColumn("until", coalesce(next_change, col("cell") + width))
        .where(col("change") < col("until"))
    )
    view_time = col("at")
    bin_start = floor_to(col("at"), width)
    join_conditions = [
        bin_start == col("cell"),
        view_time >= col("change"),
        view_time < col("until"),
    ]
    return views.join(slots, join_conditions, "left").withColumn(
        "slot", coalesce("change", bin_start)
    )
