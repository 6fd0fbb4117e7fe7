"""Detect anomalous time intervals with an isolation forest."""

import datetime
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import facets, intervals
from hitwatch.operators.forest import CONTAMINATION, ForestModel
from hitwatch.operators.intervals import INTERVAL_MINUTES
from hitwatch.operators.ranking import top
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from hitwatch.sources.exports import write_csv, write_csv_if_any
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def find_odd_intervals(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    minutes: int = INTERVAL_MINUTES,
    contamination: float = CONTAMINATION,
) -> JobRun:
    """Flag and export intervals with anomalous traffic, including both spikes and drops."""
    files = load_events(spark, events_path, needs_times=True)
    features = intervals.interval_features(files.events, minutes)
    scored = intervals.fit_interval_forest(features, minutes, contamination)[1].drop(
        "cutoff"
    )
    ordered = scored.orderBy("time_interval")
    run_ts = make_run_timestamp()
    run = finish(
        scored,
        reports={
            "summary": intervals.anomaly_summary(scored)
            .drop("flagged")
            .orderBy("hour"),
            "top_anomalies": intervals.top_anomalies(scored),
        },
        writes={
            "intervals": partial(
                write_csv, ordered, f"{output_dir}/intervals_{run_ts}"
            ),
            "anomalies": partial(
                write_csv_if_any,
                ordered.where("is_anomaly"),
                f"{output_dir}/anomalies_{run_ts}",
            ),
        },
        notes=files.warnings,
    )
    if "anomalies" not in run.outputs:
        run.note("no interval stands out")
    return run


@skipping_damaged_files
def train_then_score(
    spark: SparkSession,
    events_path: str,
    model_dir: str,
    minutes: int = INTERVAL_MINUTES,
    contamination: float = CONTAMINATION,
) -> JobRun:
    """Train on all but the latest day, then save and reload the model and score every day.

    The latest day (``is_new``) is held out when fitting the model and its cutoff, so an all-day
    incident on that day is not learned as normal traffic.
    """
    files = load_events(spark, events_path, needs_times=True)
    features = stage(intervals.interval_features(files.events, minutes)).rows
    date = to_date("time_interval")
    features = features.withColumn("is_new", date == features.agg(F.max(date)).scalar())
    model, _ = intervals.fit_interval_forest(
        features.where("NOT is_new"), minutes, contamination
    )
    model.save(spark, model_dir)
    scored = ForestModel.load(spark, model_dir).transform(features)
    return finish(scored, written={"model": model_dir}, notes=files.warnings)


@skipping_damaged_files
def score_intervals(
    spark: SparkSession, events_path: str, model_dir: str, output_dir: str
) -> JobRun:
    """Score new event files with a saved model, using the interval width it was trained on."""
    model = ForestModel.load(spark, model_dir)
    files = load_events(spark, events_path, needs_times=True)
    features = intervals.interval_features(
        files.events, model.context["interval_minutes"]
    )
    scored = stage(model.transform(features)).rows
    path = f"{output_dir}/intervals_{make_run_timestamp()}"
    return finish(
        scored,
        reports={"top_anomalies": intervals.top_anomalies(scored)},
        writes={"intervals": partial(write_csv, scored.orderBy("time_interval"), path)},
        notes=files.warnings,
    )


@skipping_damaged_files
def search_all_columns(
    spark: SparkSession,
    events_path: str,
    baseline_dir: str,
    output_dir: str,
    columns: list[str] | None = None,
    minutes: int = facets.WINDOW_MINUTES,
    min_score: float = facets.MIN_SCORE,
) -> JobRun:
    """Run generic anomaly detection on any columns and save a baseline for the live stream."""
    files = load_events(spark, events_path, needs_times=True)
    findings = facets.search_history(
        files.events, baseline_dir, columns, minutes, min_score
    )
    return _report_findings(findings, baseline_dir, output_dir, files.warnings)


@skipping_damaged_files
def search_new_files(
    spark: SparkSession,
    events_path: str,
    baseline_dir: str,
    output_dir: str,
    since: str | None = None,
    min_score: float = facets.MIN_SCORE,
) -> JobRun:
    """Detect anomalies in new files against a saved baseline, e.g. after a tracker release.

    The baseline is fixed, so a multi-day incident cannot skew it. Late-arriving rows dated before
    ``since`` are dropped; it defaults to the earliest date in the file names.
    """
    baseline = facets.Baseline.load(spark, baseline_dir)
    files = load_events(spark, events_path, needs_times=True)
    file_dates = re.findall(r"\d{4}-\d\d-\d\d", " ".join(files.file_names))
    events = files.events
    if start_date := since or min(file_dates, default=None):
        events = events.where(to_date("ts") >= datetime.date.fromisoformat(start_date))
    counts = stage(facets.count_facets(events, baseline.columns, baseline.minutes)).rows
    findings = stage(baseline.findings(counts, min_score)).rows
    return _report_findings(findings, baseline_dir, output_dir, files.warnings)


def _report_findings(
    findings: DataFrame, baseline_dir: str, output_dir: str, warnings: list[str]
) -> JobRun:
    incidents = top(findings.where("is_lead"), 20, by="score", ties="window_start")
    path = f"{output_dir}/findings_{make_run_timestamp()}"
    return finish(
        findings,
        reports={"top_findings": incidents.drop("is_lead")},
        writes={"findings": partial(write_csv_if_any, findings, path)},
        written={"baseline": baseline_dir},
        notes=warnings,
    )
