"""The result type and finalization step shared by all jobs."""

import datetime
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from hitwatch.concurrency import run_concurrently

log = logging.getLogger("hitwatch")

Report = list[dict[str, Any]]


@dataclass
class JobRun:
    """The result of a job run.

    ``result`` is the main DataFrame, ``reports`` holds small collected summaries, ``outputs``
    holds the paths written, and ``notes`` holds warnings and other messages for the user.
    """

    result: DataFrame
    reports: dict[str, Report] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)
    notes: list[str] = field(default_factory=list)

    def note(self, message: str) -> None:
        """Record a note and log it as a warning."""
        log.warning(message)
        self.notes.append(message)

    def render(self) -> str:
        """Format the reports, notes and output paths as plain text."""
        sections = [
            f"== {name} ==\n{_format_table(rows)}\n"
            for name, rows in self.reports.items()
        ]
        sections += [f"note: {note}" for note in self.notes]
        sections += [f"wrote {name}: {path}" for name, path in self.outputs.items()]
        return "\n".join(sections)

    def to_json(self) -> str:
        """Serialize reports, notes and outputs as one JSON line for schedulers and dashboards."""
        payload = {
            "reports": self.reports,
            "notes": self.notes,
            "outputs": self.outputs,
        }
        return json.dumps(payload, default=str, ensure_ascii=False)


def make_run_timestamp() -> str:
    """Return the current timestamp, used to make output paths unique per run."""
    return datetime.datetime.now().strftime("%Y%m%d_%H%M%S_%f")


def finish(
    result: DataFrame,
    *,
    reports: Mapping[str, DataFrame] | None = None,
    writes: Mapping[str, Callable[[], str | None]] | None = None,
    written: Mapping[str, str] | None = None,
    notes: Sequence[str] = (),
) -> JobRun:
    """Run a job's ``writes`` and collect its ``reports`` concurrently.

    Each write returns its path, or ``None`` if there was nothing to write; ``written`` holds paths
    already written. Reports are collected to the driver, so each must be a top-N list or have at
    most one row per hour, date or file.
    """
    reports, writes = reports or {}, writes or {}
    task_results = run_concurrently(
        result.sparkSession,
        {f"write {name}": write for name, write in writes.items()}
        | {
            f"report {name}": partial(_collect_report, df)
            for name, df in reports.items()
        },
    )
    paths = {name: task_results[f"write {name}"] for name in writes} | dict(
        written or {}
    )
    run = JobRun(
        result,
        reports={name: task_results[f"report {name}"] for name in reports},
        outputs={name: path for name, path in paths.items() if path},
    )
    for message in notes:
        run.note(message)
    log.info("%s", run.render())
    return run


def _collect_report(rows: DataFrame) -> Report:
    return [row.asDict(recursive=True) for row in rows.collect()]


def _format_table(rows: Report) -> str:
    if not rows:
        return "(none)"
    lines = [
        list(rows[0]),
        *([_format_value(value) for value in row.values()] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def _format_value(value: Any) -> str:
    if value is None:
        return "-"
    return (
        f"{value:.4f}"
        if isinstance(value, float)
        else " ".join(str(value).splitlines())
    )
