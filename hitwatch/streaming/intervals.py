"""Compute features and anomaly scores for each finalized interval of the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    window,
    window_time,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.functions.clock import to_micros
from hitwatch.jobs.run import JobRun
from hitwatch.operators import facets
from hitwatch.operators.forest import CONTAMINATION, ForestModel
from hitwatch.operators.intervals import (
    INTERVAL_MINUTES,
    fit_interval_forest,
    interval_features,
    interval_width,
)
from hitwatch.operators.sketches import SKETCH_SIZE_LOG2, sketch_key
from hitwatch.sources.tables import AppendTable
from hitwatch.streaming.feed import EVENT_TIME, Feed, to_wall_clock
from hitwatch.streaming.runner import StreamJob


def track_intervals(
    feed: Feed, output_dir: str, minutes: int = INTERVAL_MINUTES
) -> JobRun:
    """Write the traffic features of each interval once it is finalized.

    Distinct IP counts are approximate, so the state holds one HLL sketch per open interval.
    """
    bot_count = count_if(is_tagged())
    ip_sketch = hll_sketch_agg(sketch_key("ip"), SKETCH_SIZE_LOG2)
    features = (
        feed.timely()
        .groupBy(window(EVENT_TIME, interval_width(minutes)))
        .agg(
            count("ip").alias("requests"),
            hll_sketch_estimate(ip_sketch).alias("unique_ips"),
            (bot_count / count("*")).alias("bot_ratio"),
            bot_count.alias("bot_count"),
            (count("*") - bot_count).alias("human_count"),
        )
    )
    job = StreamJob(feed, output_dir)
    job.append("intervals", _with_window_start(features))
    job.set_aside_untimely()
    job.run()
    return job.finish(job.read("intervals"))


def score_live_intervals(
    feed: Feed,
    history: DataFrame,
    output_dir: str,
    minutes: int = INTERVAL_MINUTES,
    contamination: float = CONTAMINATION,
) -> JobRun:
    """Score each finalized interval with an isolation forest trained on ``history``.

    The model is saved before the stream first starts and is reused by later runs. Distinct IP
    counts are exact, as in training, so the state holds one row per open interval and IP.
    """
    job = StreamJob(feed, output_dir)
    if not ForestModel.is_saved(feed.spark, job.path("model")):
        train_df = interval_features(history, minutes)
        fit_interval_forest(train_df, minutes, contamination)[0].save(
            feed.spark, job.path("model")
        )
    model = ForestModel.load(feed.spark, job.path("model"))
    features = (
        feed.timely()
        .groupBy(
            window(EVENT_TIME, interval_width(model.context["interval_minutes"])), "ip"
        )
        .agg(count("ip").alias("requests"))
        .groupBy("window")
        .agg(F.sum("requests").alias("requests"), count("ip").alias("unique_ips"))
    )
    job.append("intervals", model.transform(_with_window_start(features)))
    job.set_aside_untimely()
    job.run()
    return job.finish(job.read("intervals"))


def search_live_columns(
    feed: Feed, baseline_dir: str, output_dir: str, min_score: float = facets.MIN_SCORE
) -> JobRun:
    """Detect anomalies of any type by comparing each finalized window with a saved baseline.

    Windows use arrival time, so every row is counted and late data does not delay findings.
    Empty windows are reported once data resumes.
    """
    baseline = facets.Baseline.load(feed.spark, baseline_dir)
    arrivals = (
        feed.arrivals()
        .withColumn("window", window(EVENT_TIME, interval_width(baseline.minutes)))
        .withColumns({"ts": col("received_ts"), "closes_at": window_time("window")})
    )
    counts = facets.count_facets(
        arrivals, baseline.columns, baseline.minutes, "closes_at"
    )
    job = StreamJob(feed, output_dir)
    findings = AppendTable(
        feed.spark, job.path("findings"), schema=facets.FINDING_SCHEMA
    )

    def write_findings(windows: DataFrame, batch_id: int) -> None:
        (last_window,) = windows.agg(F.max(to_micros("window_start"))).first()
        new_findings = baseline.findings(
            windows, min_score, after=findings.progress.get("last_window")
        )
        findings.add(new_findings, batch=batch_id, last_window=last_window)

    job.for_each_batch(findings, counts, write_findings)
    job.run()
    return job.finish(findings.read())


def _with_window_start(windows: DataFrame) -> DataFrame:
    return windows.select(
        to_wall_clock("window.start").alias("time_interval"), *windows.columns[1:]
    )
