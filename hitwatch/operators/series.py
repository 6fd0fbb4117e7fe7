"""Page-view time series, traffic peaks, top pages per peak and outage detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, desc, row_number, to_date

from hitwatch.functions.clock import MINUTE, bin_start, from_micros, to_micros
from hitwatch.operators.extrema import NEIGHBOURS, local_maxima
from hitwatch.operators.ranking import top
from hitwatch.operators.sequences import number_in_chunks

PAGE_VIEW = "page_view"
TOP_PEAKS = 10


def is_page_view() -> Column:
    """Match rows whose event type is exactly ``page_view``."""
    return col("event") == PAGE_VIEW


def count_series(
    events: DataFrame, width: str = "1 minute", per: Sequence[str] = ()
) -> DataFrame:
    """Rows per time bin as ``ts`` and ``requests``. A bin without rows does not exist."""
    bins = events.groupBy(*per, bin_start("ts", width).alias("ts"))
    return bins.agg(count("*").alias("requests"))


def page_view_series(
    events: DataFrame, width: str = "1 minute", per: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`count_series` over page views only."""
    return count_series(events.where(is_page_view()), width, per)


def top_peaks(
    series: DataFrame, n: int = TOP_PEAKS, local_maxima_only: bool = False
) -> DataFrame:
    """Return the ``n`` bins with the most requests, breaking ties by earliest timestamp.

    One long surge can fill the entire result. ``local_maxima_only`` selects one bin per surge
    instead and requires a series with the ``local_max`` column.
    """
    candidates = (
        series.where(col("local_max").isNotNull()) if local_maxima_only else series
    )
    return candidates.orderBy(desc("requests"), "ts").limit(n)


def content_peaks(events: DataFrame, order: int = NEIGHBOURS) -> DataFrame:
    """Find local maxima in each content item's views per minute, with their share of site views."""
    node_series = page_view_series(
        events.where(col("node_id").isNotNull()), per=["node_id"]
    )
    site_series = page_view_series(events).withColumnRenamed(
        "requests", "site_requests"
    )
    return (
        local_maxima(node_series, keys=["node_id"], order=order)
        .join(site_series, "ts")
        .withColumn("site_share", col("requests") / col("site_requests"))
        .select("node_id", "ts", "requests", "site_share")
    )


def top_pages_per_peak(
    events: DataFrame, n_peaks: int = TOP_PEAKS, n_pages: int = 5
) -> DataFrame:
    """Return the most viewed URLs in each peak minute, with their share of that minute's views.

    Peaks are computed first so that only URLs viewed in those minutes are shuffled.
    """
    peak_minutes = top_peaks(page_view_series(events), n_peaks)
    views = (
        events.where(is_page_view() & col("url").isNotNull())
        .select(bin_start("ts", "1 minute").alias("ts"), "url")
        .join(broadcast(peak_minutes), "ts")
        .groupBy("ts", "requests", "url")
        .agg(count("*").alias("views"))
    )
    share = (col("views") / col("requests")).alias("share")
    ranked = top(views, n_pages, by="views", ties="url", per=["ts"])
    return ranked.select("ts", "place", "url", "views", share)


def find_outages(events: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Find gaps between active minutes in which no events of any type were recorded."""
    active_minutes = number_in_chunks(
        count_series(events),
        order=["ts"],
        piece=to_date("ts"),
        carry=["ts", "requests"],
    )
    gap_start = to_micros("previous_ts") + MINUTE
    return active_minutes.select(
        from_micros(gap_start).alias("gap_start"),
        col("ts").alias("gap_end"),
        ((to_micros("ts") - gap_start) / MINUTE).cast("bigint").alias("silent_minutes"),
        col("previous_requests").alias("requests_before"),
        col("requests").alias("requests_after"),
    ).where(col("silent_minutes") >= min_gap_minutes)


def rank_peaks(peaks: DataFrame) -> DataFrame:
    """Rank the local maxima of a single per-minute series by descending ``requests`` as ``place``.

    An unpartitioned window is safe here: at most one in eleven of a day's 1,440 minutes is a
    local maximum, regardless of traffic volume.
    """
    rank = row_number().over(Window.orderBy(desc("requests"), "ts"))
    return peaks.withColumn("place", rank.cast("bigint"))
