"""Count page views per minute in the live feed and alert on peaks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, window

from hitwatch.functions.clock import bin_start, from_micros, to_micros
from hitwatch.jobs.run import JobRun
from hitwatch.operators.broadcasts import classify_peaks
from hitwatch.operators.extrema import NEIGHBOURS, local_maxima
from hitwatch.operators.series import is_page_view
from hitwatch.sources.tables import AppendTable, small_table
from hitwatch.streaming.feed import EVENT_TIME, Feed, to_wall_clock
from hitwatch.streaming.runner import StreamJob

_ALERT_SCHEMA = "ts timestamp_ntz, requests bigint, matches bigint, verdict string"


def track_minutes(feed: Feed, output_dir: str) -> JobRun:
    """Upsert per-minute page view counts, including arbitrarily late data.

    There is no watermark, so the state holds one small row for every minute ever seen.
    """
    counts = (
        feed.deliveries()
        .where(is_page_view())
        .groupBy(bin_start("ts", "1 minute").alias("ts"))
        .agg(
            count("*").alias("requests"),
            count_if(feed.is_late()).alias("late_requests"),
            F.max("received_ts").alias("last_received"),
        )
    )
    job = StreamJob(feed, output_dir)
    minutes_table = job.upsert("minutes", counts, ["ts"])
    job.run()
    return job.finish(minutes_table.read())


def alert_on_spikes(
    feed: Feed, schedule: DataFrame, output_dir: str, neighbours: int = NEIGHBOURS
) -> JobRun:
    """Write one alert per local page view peak, classified against the broadcast schedule.

    The watermark finalizes one-minute windows in event-time order. A minute is evaluated once
    ``neighbours`` later minutes are finalized, or the feed has ended.
    """
    minute_counts = (
        feed.timely(is_page_view())
        .groupBy(window(EVENT_TIME, "1 minute"))
        .agg(count("*").alias("requests"))
        .select(to_wall_clock("window.start").alias("ts"), "requests")
    )
    job = StreamJob(feed, output_dir)
    alerts = AppendTable(feed.spark, job.path("alerts"), schema=_ALERT_SCHEMA)
    detector = _IncrementalPeakDetector(alerts, schedule, neighbours)
    job.for_each_batch(alerts, minute_counts, detector.add_minutes)
    job.set_aside_untimely()
    if job.run():
        detector.end()
    return job.finish(alerts.read())


@dataclass(frozen=True)
class _IncrementalPeakDetector:
    """Incrementally detects peaks in a per-minute time series and writes them as alerts.

    Each commit stores the tail of the series, newest first: ``neighbours`` pending minutes that
    still need later data, followed by the same number of already evaluated minutes.
    """

    alerts: AppendTable
    schedule: DataFrame
    neighbours: int

    def add_minutes(self, minute_counts: DataFrame, batch_id: int) -> None:
        """Extend the series and evaluate the minutes that now have all their neighbours."""
        series = minute_counts.union(self._tail_series())
        newest_first = series.select(to_micros("ts").alias("at"), "requests").orderBy(
            desc("at")
        )
        tail = [minute.asDict() for minute in newest_first.take(2 * self.neighbours)]
        waiting = tail[: self.neighbours]
        self.alerts.add(self._new_alerts(series, waiting), batch=batch_id, tail=tail)

    def end(self) -> None:
        """Flush the pending minutes, evaluating them against the available neighbours."""
        if self._tail:
            final_alerts = self._new_alerts(self._tail_series(), waiting=[])
            self.alerts.add(final_alerts, batch=self.alerts.progress["batch"], tail=[])

    @property
    def _tail(self) -> list[dict]:
        return self.alerts.progress.get("tail", [])

    def _tail_series(self) -> DataFrame:
        minute_counts = small_table(
            self.alerts.spark, self._tail, "at bigint, requests bigint"
        )
        return minute_counts.select(from_micros(col("at")).alias("ts"), "requests")

    def _new_alerts(self, series: DataFrame, waiting: list[dict]) -> DataFrame:
        excluded = [minute["at"] for minute in self._tail[self.neighbours :] + waiting]
        peaks = local_maxima(series, order=self.neighbours).where(
            ~to_micros("ts").isin(excluded)
        )
        return classify_peaks(peaks.select("ts", "requests"), self.schedule)
