"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import (
    backfill,
    bots,
    content,
    incremental,
    ingest,
    intervals,
    schedule,
    sessions,
    spikes,
    traffic,
)
from hitwatch.jobs.run import JobRun, finish, log
from hitwatch.plans.registry import run_query
from hitwatch.session import build_session
from hitwatch.sources import filesystem
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import EventFiles, load_events
from hitwatch.sources.exports import write_parquet
from hitwatch.sources.schedule import read_schedule, read_schedule_lines
from hitwatch.streaming import bots as live_bots
from hitwatch.streaming import hygiene as live_hygiene
from hitwatch.streaming import intervals as live_intervals
from hitwatch.streaming import outages as live_outages
from hitwatch.streaming import peaks as live_peaks
from hitwatch.streaming import sessions as live_sessions
from hitwatch.streaming.feed import Feed
from hitwatch.streaming.replay import replay


def _create_replay_feed(
    rows: DataFrame, folder: str, order_by: str = "received_ts"
) -> JobRun:
    """Write archived deliveries as a bounded feed for replay through a streaming job."""
    return finish(rows, written={"feed": replay(rows, folder, order_by).folder})


COMMANDS: dict[str, Callable[..., JobRun]] = {
    "spikes": spikes.explain_spikes,
    "export-peaks": spikes.export_peak_matches,
    "bots": bots.find_hidden_bots,
    "bot-behaviour": bots.score_bot_behaviour,
    "intervals": intervals.find_odd_intervals,
    "train-forest": intervals.train_then_score,
    "score-intervals": intervals.score_intervals,
    "search": intervals.search_all_columns,
    "search-new": intervals.search_new_files,
    "traffic": traffic.summarise_traffic,
    "nights": traffic.inspect_nights,
    "hour": traffic.inspect_hour,
    "page-order": sessions.check_page_order,
    "devices": sessions.profile_devices,
    "missing-ids": content.find_missing_node_ids,
    "missing-ids-per-file": content.count_missing_node_ids,
    "recover-ids": content.recover_node_ids,
    "backfill": backfill.backfill,
    "list-files": ingest.list_daily_files,
    "checked-intake": ingest.take_in_checked,
    "accept-legacy": ingest.accept_legacy_files,
    "normalize": ingest.normalize_layouts,
    "clean": ingest.clean_events,
    "merge-store": ingest.merge_into_store,
    "load-schedule": schedule.load_delivery,
    "start-schedule": schedule.start_store,
    "update-schedule": schedule.apply_delivery,
    "update-minutes": incremental.update_minute_table,
    "update-bot-register": incremental.update_bot_register,
    "update-visitors": incremental.update_visitor_summaries,
    "replay-feed": _create_replay_feed,
    "live-clean": live_hygiene.clean_feed,
    "live-missing-ids": live_hygiene.route_missing_nodes,
    "live-minutes": live_peaks.track_minutes,
    "live-spikes": live_peaks.alert_on_spikes,
    "live-intervals": live_intervals.track_intervals,
    "live-scores": live_intervals.score_live_intervals,
    "live-search": live_intervals.search_live_columns,
    "live-heavy-hitters": live_bots.alert_on_heavy_hitters,
    "live-bots": live_bots.alert_on_hidden_bots,
    "live-outages": live_outages.alert_on_outages,
    "live-visits": live_sessions.cut_visits,
    "live-page-order": live_sessions.watch_page_order,
    "query": run_query,
}

PARAMETER_HELP = {
    "baseline_dir": "the folder of the stored baseline",
    "columns": "the columns to search; all by default",
    "contamination": "the share of intervals to flag, from 0.01 to 0.5",
    "data_dir": "the folder of the named tables",
    "date": "the date, as YYYY-MM-DD",
    "detectors": "the detectors to run",
    "end_hour": "the last hour of the night, itself included",
    "events": "a Parquet file, glob pattern or folder of events",
    "events_path": "a Parquet file, glob pattern or folder of events",
    "feed": "the folder into which the deliveries are dropped",
    "files": "the names of the files to take; all by default",
    "files_per_batch": "the most feed files in one micro-batch",
    "files_per_step": "how many files to judge between two commits",
    "folder": "a new folder for the feed",
    "folds": "into how many groups to split the addresses for scoring",
    "fresh_seconds": "how far the time of a fresh row may be from its receipt",
    "history": "the events to train on",
    "hour": "the hour of day, from 0 to 23",
    "lines": "a CSV delivery of the schedule",
    "local_maxima_only": "take only one minute of each surge",
    "min_score": "how many robust standard deviations make a finding",
    "minutes": "the length of an interval",
    "model_dir": "the folder of the stored model",
    "name": "the name of the query",
    "neighbours": "how many minutes on each side a local maximum must exceed",
    "order_by": "received_ts, or delivery_id for live-bots",
    "output_dir": "the folder to write to",
    "pattern": "the file names to take; all Parquet files if none matches",
    "pause": "the longest pause within a visit",
    "peaks": "how many of the busiest minutes to take",
    "poll_interval": "keep running and look for files this often, such as '30 seconds'",
    "popular_types": "how many programme types count as popular",
    "redo": "the names of finished files to judge again",
    "rows": "a Parquet file, glob pattern or folder, read as it was written",
    "schedule": "the schedule, as a CSV file, Parquet table or store",
    "schedule_path": "the schedule, as a CSV file, Parquet table or store",
    "session_column": "the column of the session cookie",
    "silence_seconds": "a longer time without a fresh row is an outage",
    "since": "the first date to search, as YYYY-MM-DD",
    "slide": "how often a window starts",
    "sources": "one path of event files per layout",
    "start_hour": "the first hour of the night",
    "store_dir": "the folder of the store",
    "strict": "fail if the period has no rows",
    "table_dir": "the folder of the stored table",
    "threshold": "an address with more requests than this is heavy",
    "tolerance_seconds": "how far the time of a timely row may be from its receipt",
    "visitor_column": "the column of the visitor cookie",
    "window": "the length of a window",
}

_LIST_PARAMETERS = ("sources", "files", "detectors", "redo", "columns")
_FEED_OPTIONS = [
    p for p in inspect.signature(Feed).parameters.values() if p.default is not p.empty
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its reports. On invalid input, print an error and return 2."""
    args = build_parser().parse_args(argv)
    job = COMMANDS[args.command]
    spark = build_session(f"hitwatch {args.command}")
    try:
        run = _run_job(spark, job, vars(args))
        if args.output:
            run.outputs["result"] = write_parquet(run.result, args.output)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"hitwatch {args.command}: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
    if args.show or not (run.reports or run.outputs or args.json):
        run.result.show(args.show or 20, truncate=60)
    print(run.to_json() if args.json else run.render())
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        "hitwatch", description="Find anomalies in click events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        parameters = inspect.signature(job).parameters
        for parameter in [
            *parameters.values(),
            *(_FEED_OPTIONS if "feed" in parameters else []),
        ]:
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=0, help="print this many result rows"
        )
        subparser.add_argument(
            "--output", help="also write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--json", action="store_true", help="print the reports as JSON"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    kwargs: dict[str, Any] = {"help": PARAMETER_HELP[name]}
    if annotation in (int, float):
        kwargs["type"] = annotation
    elif annotation is bool:
        kwargs["action"] = "store_true"
    elif name in _LIST_PARAMETERS:
        kwargs["nargs"] = "+"
    if default is parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        kwargs["help"] += " (default: %(default)s)" if default else ""
        parser.add_argument("--" + name.replace("_", "-"), default=default, **kwargs)


@skipping_damaged_files
def _run_job(
    spark: SparkSession, job: Callable[..., JobRun], given: dict[str, Any]
) -> JobRun:
    return job(**_resolve_job_arguments(spark, job, given))


def _resolve_job_arguments(
    spark: SparkSession, job: Callable, given: dict[str, Any]
) -> dict[str, Any]:
    """Build the job's keyword arguments, loading table arguments from their paths."""
    load = cache(partial(_load_event_files, spark))
    resolvers: dict[str, Callable[[Any], Any]] = {
        "spark": lambda _: spark,
        "feed": lambda path: Feed(
            spark, path, **{p.name: given[p.name] for p in _FEED_OPTIONS}
        ),
        "events": lambda path: load(path).events,
        "files": lambda names: names or load(given["events"]).file_names,
        "history": lambda path: load(path).events,
        "rows": lambda path: load(path).as_written,
        "sources": lambda paths: {
            name: load(p).as_written for name, p in _parse_named_paths(paths).items()
        },
        "schedule": partial(read_schedule, spark),
        "lines": partial(read_schedule_lines, spark),
    }
    return {
        name: resolvers[name](given.get(name)) if name in resolvers else given[name]
        for name in inspect.signature(job).parameters
    }


def _load_event_files(spark: SparkSession, path: str) -> EventFiles:
    files = load_events(spark, path)
    for warning in files.warnings:
        log.warning(warning)
    return files


def _parse_named_paths(paths: list[str]) -> dict[str, str]:
    paths_by_name = {
        filesystem.base_name(path).removesuffix(".parquet"): path for path in paths
    }
    if len(paths_by_name) < len(paths):
        raise ValueError(
            "sources are told apart by the last part of their path, which must differ"
        )
    return paths_by_name
