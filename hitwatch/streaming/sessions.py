"""Sessionize the live feed and detect page number anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    session_window,
    struct,
)

from hitwatch.functions.bots import is_confirmed_bot
from hitwatch.functions.devices import count_distinct_devices
from hitwatch.functions.identity import FINGERPRINT
from hitwatch.jobs.run import JobRun
from hitwatch.operators import page_order
from hitwatch.operators.page_order import SESSION_KEYS
from hitwatch.operators.series import is_page_view
from hitwatch.sources.schemas import PAGE_NUMBER, SESSION, VISITOR
from hitwatch.sources.tables import AppendTable
from hitwatch.sources.workspace import stage
from hitwatch.streaming.feed import EVENT_TIME, Feed
from hitwatch.streaming.runner import StreamJob

_SESSION_KEY_SCHEMA = "user_id string, session_id string"
_STEP = f"{_SESSION_KEY_SCHEMA}, event_index long, ts timestamp_ntz, {PAGE_NUMBER} long, previous_number long"
_ANOMALY_SCHEMA = f"{_STEP}, delta long, anomaly_type string"
_SEGMENT_SCHEMA = f"{_STEP}, stretch long, length long, last_number long"


def cut_visits(feed: Feed, output_dir: str, pause: str = "30 minutes") -> JobRun:
    """Write each completed visit, sessionizing by visitor with an inactivity gap of ``pause``."""
    visits = (
        feed.timely(col(VISITOR).isNotNull())
        .groupBy(col(VISITOR).alias("user_id"), session_window(EVENT_TIME, pause))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("requests"),
            count_if(is_page_view()).alias("page_views"),
            count_distinct_devices().alias("device_count"),
        )
    )
    job = StreamJob(feed, output_dir)
    job.append("visits", visits.drop("session_window"))
    job.set_aside_untimely()
    job.run()
    return job.finish(job.read("visits"))


def watch_page_order(feed: Feed, output_dir: str) -> JobRun:
    """Write each page number reset and skip once, in event-time order despite out-of-order rows.

    The first query deduplicates events and buffers them until the watermark passes. Its
    micro-batches go through the same operator as the daily files, which splits long sessions, and
    produce one segment summary per session. The second query combines these segments. It receives
    one row per session and batch, regardless of session size, and keeps the segment ID, length and
    last page number in the state store. These determine the session's offset without a Python call
    per session.
    """
    has_keys = col(VISITOR).isNotNull() & col(SESSION).isNotNull()
    events = feed.timely(has_keys & col(PAGE_NUMBER).isNotNull() & ~is_confirmed_bot())
    pages = page_order.page_events(events, keep=[EVENT_TIME])
    deduplicated_pages = pages.groupBy(*pages.columns).count().drop(EVENT_TIME, "count")
    job = StreamJob(feed, output_dir)
    segments = AppendTable(feed.spark, job.path("stretches"), schema=_SEGMENT_SCHEMA)
    anomalies = AppendTable(feed.spark, job.path("anomalies"), schema=_ANOMALY_SCHEMA)
    histories = (
        segments.follow()
        .where("event_index = 0")
        .groupBy(*SESSION_KEYS)
        .agg(collect_list(struct("stretch", "length", "last_number")).alias("history"))
    )

    def write_segments(batch_df: DataFrame, batch_id: int) -> None:
        steps = stage(page_order.steps_by_time(batch_df).drop(FINGERPRINT)).rows
        summaries = page_order.summarise_segments(steps)
        segments.add(
            summaries.withColumn("stretch", lit(segments.commits + 1)), batch=batch_id
        )

    def write_anomalies(batch_df: DataFrame, batch_id: int) -> None:
        first_segment = anomalies.progress.get("stretch", 0) + 1
        (last_segment,) = batch_df.agg(F.max(array_max("history.stretch"))).first()
        summaries = segments.read_commits(range(first_segment, last_segment + 1))
        with_offsets = summaries.join(
            _get_segment_start_states(batch_df).hint("merge"),
            [*SESSION_KEYS, "stretch"],
        )
        anomalies.add(
            page_order.offset_segment_anomalies(with_offsets),
            batch=batch_id,
            stretch=last_segment,
        )

    job.for_each_batch(segments, deduplicated_pages, write_segments)
    job.set_aside_untimely()
    job.for_each_batch(anomalies, histories, write_anomalies, "update", downstream=True)
    job.run()
    return job.finish(anomalies.read())


def _get_segment_start_states(histories: DataFrame) -> DataFrame:
    """Return the session's cumulative page count and last page number before each segment."""
    segment_window = Window.partitionBy(*SESSION_KEYS).orderBy("stretch")
    return histories.select(*SESSION_KEYS, inline("history")).select(
        *SESSION_KEYS,
        "stretch",
        (F.sum("length").over(segment_window) - col("length")).alias("pages_before"),
        lag("last_number").over(segment_window).alias("number_before"),
    )
