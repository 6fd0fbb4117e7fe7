"""Jobs that detect untagged bots."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, hour

from hitwatch.functions.bots import REQUEST_THRESHOLD
from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import behaviour, bots
from hitwatch.operators.ranking import top
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from hitwatch.sources.exports import write_csv
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def find_hidden_bots(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    threshold: int = REQUEST_THRESHOLD,
) -> JobRun:
    """Flag untagged bots by request volume or user-agent string, and export every bot row."""
    files = load_events(spark, events_path, needs_times=True)
    hourly = stage(bots.build_ip_profiles(files.events, hour("ts").alias("hour"))).rows
    profiles = stage(bots.merge_ip_profiles(hourly))
    bot_ips = bots.filter_bot_ips(profiles.rows, threshold).select("ip", "requests")
    bot_ips = stage(bot_ips, addresses=count("*"))
    bot_rows = bots.flag_bots(files.events, threshold, bot_ips).where("is_bot")
    export = partial(write_csv, bot_rows, f"{output_dir}/bots_{make_run_timestamp()}")
    return finish(
        bot_rows,
        reports={
            "totals": bots.summarise_detections(profiles.rows, threshold),
            "rows_per_hour": bots.rows_per_hour(hourly).orderBy("hour"),
            "top_bots": bots.top_bots(profiles.rows, threshold),
        },
        writes={"bots": export} if bot_ips.metrics["addresses"] else {},
        notes=files.warnings,
    )


@skipping_damaged_files
def score_bot_behaviour(
    spark: SparkSession, events_path: str, folds: int = behaviour.FOLDS
) -> JobRun:
    """Train a model on the behaviour of tagged bots and rank untagged IPs by bot score."""
    files = load_events(spark, events_path, needs_times=True)
    scored = behaviour.score_bot_likeness(files.events, folds)
    suspects = top(scored.where(~col("is_tagged")), 10, by="bot_score", ties="ip")
    return finish(
        scored,
        reports={
            "held_out": behaviour.area_under_roc(scored),
            "top_suspects": suspects,
        },
        notes=files.warnings,
    )
