"""Detect outages in the live feed from gaps in arrival time."""

import threading
import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, nvl2, when

from hitwatch.functions.clock import SECOND, floor_to, from_micros, to_micros
from hitwatch.jobs.run import JobRun
from hitwatch.operators.skew import broadcast_if_small
from hitwatch.sources.tables import KeyedTable, small_table
from hitwatch.sources.workspace import stage
from hitwatch.streaming.feed import Feed
from hitwatch.streaming.runner import StreamJob

_ALERT_SCHEMA = (
    "silent_from timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz, "
    "stale_rows long, status string"
)
_ARRIVAL_SCHEMA = "at long, is_fresh boolean, rows long"
_GAP_SCHEMA = "since long, until long, stale_rows long"


def alert_on_outages(
    feed: Feed, output_dir: str, silence_seconds: int = 300, fresh_seconds: int = 60
) -> JobRun:
    """Open an alert when fresh rows stop for over ``silence_seconds``; close it when they resume.

    A row is fresh if its ``ts`` is within ``fresh_seconds`` of its ``received_ts``, so late data
    cannot mask an outage. A confirmed alert has ``status`` ``open`` or ``closed``. If no data
    arrives at all, a long-running job raises a ``suspected`` alert based on processing time, which
    becomes ``withdrawn`` if the rows were only delayed. The result contains only confirmed alerts.
    """
    received = to_micros("received_ts")
    is_fresh = coalesce(
        F.abs(received - to_micros("ts")) <= fresh_seconds * SECOND, lit(False)
    )
    arrivals = feed.deliveries().select(
        received.alias("at"), is_fresh.alias("is_fresh")
    )
    job = StreamJob(feed, output_dir)
    alerts = KeyedTable(
        feed.spark, job.path("alerts"), ["silent_from"], schema=_ALERT_SCHEMA
    )
    monitor = _OutageMonitor(alerts, silence_seconds * SECOND)
    job.for_each_batch(alerts, arrivals, monitor.take_batch)
    job.run(monitor.check_clock)
    return job.finish(
        alerts.read().where("status IN ('open', 'closed')").drop("status")
    )


class _OutageMonitor:
    """Maintains the alerts table, storing the open gap as ``tail`` in its progress metadata."""

    def __init__(self, alerts: KeyedTable, limit: int):
        self.alerts, self.limit = alerts, limit
        self.writing = threading.Lock()
        self.last_news = time.monotonic()

    def take_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        """Upsert the alerts that a micro-batch opens, updates or closes."""
        with self.writing:
            progress = self.alerts.progress
            prior_arrivals = small_table(
                self.alerts.spark,
                _state_to_arrivals(progress.get("tail")),
                _ARRIVAL_SCHEMA,
            )
            arrivals = arrivals.withColumn("rows", lit(1)).unionByName(prior_arrivals)
            gaps = stage(_find_gaps(arrivals, self.limit)).rows
            open_gap = gaps.where("until IS NULL").select(
                "since", "stale_rows", "latest", "ties"
            )
            outages = gaps.where(
                coalesce("until", "latest") - col("since") > self.limit
            )
            updates = self._as_alerts(
                outages, nvl2("until", lit("closed"), lit("open"))
            )
            if progress.get("is_suspected"):
                withdrawn = self._tail_alert("withdrawn").join(
                    updates, "silent_from", "left_anti"
                )
                updates = updates.union(withdrawn)
            self.alerts.add(updates, batch=batch_id, tail=open_gap.first())
            self.last_news = time.monotonic()

    def check_clock(self) -> None:
        """Write a ``suspected`` alert once the open gap plus the idle time exceeds the limit."""
        with self.writing:
            progress = self.alerts.progress
            if not progress.get("tail") or progress.get("is_suspected"):
                return
            gap_start, _, last_arrival, _ = progress["tail"]
            idle_micros = (time.monotonic() - self.last_news) * SECOND
            if (
                last_arrival - gap_start
                <= self.limit
                < last_arrival - gap_start + idle_micros
            ):
                self.alerts.add(
                    self._tail_alert("suspected"), **progress, is_suspected=True
                )

    def _tail_alert(self, status: str) -> DataFrame:
        gap = dict(zip(("since", "stale_rows"), self.alerts.progress["tail"]))
        return self._as_alerts(
            small_table(self.alerts.spark, [gap], _GAP_SCHEMA), lit(status)
        )

    def _as_alerts(self, gaps: DataFrame, status: Column) -> DataFrame:
        return gaps.select(
            from_micros(col("since")).alias("silent_from"),
            from_micros(col("since") + self.limit).alias("alert_at"),
            from_micros(col("until")).alias("resumed_at"),
            "stale_rows",
            status.alias("status"),
        )


def _state_to_arrivals(state: list[int] | None) -> list[dict]:
    """Expand the saved state into three weighted rows that summarize all earlier arrivals.

    Rows at the latest arrival time are counted separately, as a fresh row may still tie with them.
    """
    if not state:
        return []
    gap_start, stale_count, last_arrival, tie_count = state
    return [
        {"at": gap_start, "is_fresh": True, "rows": 0},
        {
            "at": min(gap_start + 1, last_arrival),
            "is_fresh": False,
            "rows": stale_count - tie_count,
        },
        {"at": last_arrival, "is_fresh": False, "rows": tie_count},
    ]


def _find_gaps(arrivals: DataFrame, limit: int) -> DataFrame:
    """Return the gaps that cross a multiple of ``limit``, as only those can be longer than it.

    Each gap includes its ``stale_rows`` count, the overall ``latest`` arrival time, and its row
    count at that time (``ties``). Only one row per bin of width ``limit`` is sorted.
    """
    binned = arrivals.withColumn("bin", floor_to(col("at"), limit))
    fresh_at = when(col("is_fresh"), col("at"))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    bins = stage(
        binned.groupBy("bin")
        .agg(
            F.min(fresh_at).alias("first"),
            F.max(fresh_at).alias("last"),
            F.max("at").alias("end"),
        )
        .withColumn("before", F.max("last").over(preceding_window.orderBy("bin")))
        .withColumn(
            "until", F.min("first").over(preceding_window.orderBy(desc("bin")))
        ),
        latest=F.max("end"),
    )
    last_arrival = lit(bins.metrics["latest"]).cast("long")
    gap_start = expr(
        "CASE WHEN at > last THEN last WHEN first IS NULL OR at < first THEN before END"
    )
    counts = (
        binned.join(broadcast_if_small(bins), "bin")
        .groupBy(gap_start.alias("since"))
        .agg(
            F.sum("rows").alias("stale_rows"),
            F.sum(when(col("at") == last_arrival, col("rows"))).alias("ties"),
        )
    )
    gaps = bins.rows.select(
        col("last").alias("since"), "until", last_arrival.alias("latest")
    )
    gaps_with_counts = gaps.where("since IS NOT NULL").join(counts, "since", "left")
    return gaps_with_counts.fillna(0, ["stale_rows", "ties"])
