"""Resumable backfill that runs detectors over daily files, evaluating each file independently."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hitwatch.concurrency import run_concurrently
from hitwatch.functions.bots import REQUEST_THRESHOLD
from hitwatch.jobs.run import JobRun, finish
from hitwatch.operators import bots, content, devices, traffic
from hitwatch.sources.events import file_names
from hitwatch.sources.tables import COMMIT, AppendTable, small_table

FILES_PER_BATCH = 30


def _detect_hidden_bots(events: DataFrame) -> DataFrame:
    hidden_count = bots.hidden_rows(col("requests") > REQUEST_THRESHOLD).alias(
        "findings"
    )
    ip_profiles = bots.build_ip_profiles(events, "file_name")
    return ip_profiles.select("file_name", "ip", "requests", hidden_count).where(
        "findings > 0"
    )


def _detect_night_heavy_hitters(events: DataFrame) -> DataFrame:
    request_counts = traffic.ip_request_counts(
        events.where(traffic.is_night()), col("file_name")
    )
    return traffic.heavy_hitters(request_counts).withColumn("findings", lit(1))


def _detect_multi_device_sessions(events: DataFrame) -> DataFrame:
    return devices.find_multi_device_sessions(events, ["file_name"]).withColumn(
        "findings", lit(1)
    )


def _detect_missing_node_ids(events: DataFrame) -> DataFrame:
    by_url = content.problem_rows(events).groupBy("file_name", "url")
    return by_url.agg(count("*").alias("findings"))


# Each detector returns the flagged IPs, sessions or URLs per file, with a `findings` count.
DETECTORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "hidden_bots": _detect_hidden_bots,
    "night_heavy_hitters": _detect_night_heavy_hitters,
    "multi_device": _detect_multi_device_sessions,
    "missing_node": _detect_missing_node_ids,
}


def backfill(
    events: DataFrame,
    output_dir: str,
    detectors: Sequence[str] = tuple(DETECTORS),
    redo: Sequence[str] = (),
    files: Sequence[str] | None = None,
    files_per_step: int = FILES_PER_BATCH,
) -> JobRun:
    """Run ``detectors`` on their unprocessed files and return finding counts for all files.

    ``files`` lists the available files and defaults to all files in ``events``. Files in ``redo``
    are reprocessed and their findings replaced. Each detector commits after every
    ``files_per_step`` files, so an interruption loses at most one batch of its work.
    """
    if not detectors or not DETECTORS.keys() >= set(detectors):
        raise ValueError(
            f"choose detectors from {', '.join(DETECTORS)}, not {list(detectors)}"
        )
    spark = events.sparkSession
    available_files = file_names(events) if files is None else sorted(set(files))

    def process_pending_files(detector: str) -> str:
        table = AppendTable(spark, f"{output_dir}/{detector}")
        processed = table.progress.get("files", {})
        pending = [
            name for name in available_files if name in redo or name not in processed
        ]
        batches = [
            pending[i : i + files_per_step]
            for i in range(0, len(pending), files_per_step)
        ]
        for batch in batches if batches or table.commits else [[]]:
            findings = DETECTORS[detector](events.where(col("file_name").isin(batch)))
            processed = processed | dict.fromkeys(batch, table.commits + 1)
            table.add(findings.sortWithinPartitions("file_name"), files=processed)
        return table.path

    written = run_concurrently(
        spark, {name: partial(process_pending_files, name) for name in detectors}
    )
    counts = (_count_findings(spark, output_dir, detector) for detector in written)
    return finish(reduce(DataFrame.union, counts), written=written)


def read_latest_findings(
    spark: SparkSession, output_dir: str, detector: str
) -> DataFrame:
    """Read a detector's findings from the latest commit that processed each file."""
    table = AppendTable(spark, f"{output_dir}/{detector}")
    latest = table.read_with_commit().join(
        _get_processed_files(table), ["file_name", COMMIT], "left_semi"
    )
    return latest.drop(COMMIT)


def _get_processed_files(table: AppendTable) -> DataFrame:
    files = [
        {"file_name": name, COMMIT: n} for name, n in table.progress["files"].items()
    ]
    return small_table(table.spark, files, f"file_name string, {COMMIT} long")


def _count_findings(spark: SparkSession, output_dir: str, detector: str) -> DataFrame:
    table = AppendTable(spark, f"{output_dir}/{detector}")
    totals = (
        table.read_with_commit()
        .groupBy("file_name", COMMIT)
        .agg(F.sum("findings").alias("n"))
    )
    return (
        _get_processed_files(table)
        .join(totals, ["file_name", COMMIT], "left")
        .select(
            "file_name",
            lit(detector).alias("detector"),
            coalesce("n", lit(0)).alias("findings"),
        )
    )
