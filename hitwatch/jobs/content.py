"""Jobs that find and repair rows with content metadata but no ``node_id``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import content
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import ALL_FILES, load_events
from hitwatch.sources.exports import write_csv_if_any, write_parquet
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def find_missing_node_ids(
    spark: SparkSession, events_path: str, output_dir: str
) -> JobRun:
    """Find and export rows that have content metadata but no ``node_id``."""
    files = load_events(spark, events_path, ALL_FILES)
    if "node_id" in files.absent:
        raise ValueError(f"the events at {events_path} have no node_id column")
    present_columns = [
        name for name in content.CONTENT_COLUMNS if name not in files.absent
    ]
    problems = stage(content.problem_rows(files.events)).rows
    reports = {"top_urls": content.top_urls(problems)}
    if present_columns:
        reports["filled_columns"] = content.count_populated_by_column(
            problems, present_columns
        )
    return finish(
        problems,
        reports=reports,
        writes={
            "problem_rows": partial(_export_missing_node_ids, problems, output_dir)
        },
        notes=files.warnings,
    )


def count_missing_node_ids(rows: DataFrame, output_dir: str) -> JobRun:
    """Count missing node ids per file in raw rows of any schema, and export the affected rows."""
    absent = [name for name in content.CONTENT_COLUMNS if name not in rows.columns]
    return finish(
        content.count_problems_by_file(rows),
        writes={
            "problem_rows": partial(
                _export_missing_node_ids, content.problem_rows(rows), output_dir
            )
        },
        notes=(
            [f"absent columns are not checked: {', '.join(absent)}"] if absent else []
        ),
    )


@skipping_damaged_files
def recover_node_ids(spark: SparkSession, events_path: str, output_dir: str) -> JobRun:
    """Write all events, filling missing node ids where other rows with the same URL agree."""
    files = load_events(spark, events_path)
    plan = stage(content.build_recovery_plan(files.events))
    repaired = content.repair_node_ids(files.events, plan)
    status_counts = plan.rows.groupBy("status").agg(
        count("*").alias("urls"), F.sum("problem_rows").alias("problem_rows")
    )
    path = f"{output_dir}/repaired_events_{make_run_timestamp()}"
    return finish(
        plan.rows,
        reports={"outcome": status_counts},
        writes={"events": partial(write_parquet, repaired, path)},
        notes=files.warnings,
    )


def _export_missing_node_ids(problems: DataFrame, output_dir: str) -> str | None:
    return write_csv_if_any(
        problems, f"{output_dir}/missing_node_ids_{make_run_timestamp()}"
    )
