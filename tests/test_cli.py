"""Tests for CLI argument parsing and job dispatch."""

import json
import re
from pathlib import Path

import pytest

from hitwatch.cli import COMMANDS, main
from hitwatch.plans.registry import QUERIES
from tests.builders import make_hit, write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        assert main(list(map(str, arguments))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", ["", *COMMANDS])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert "usage: hitwatch" in capsys.readouterr().out


def test_job_prints_reports_and_output_paths(run, odd_dir, tmp_path):
    events_path = f"{odd_dir}/site_hits.parquet"
    stdout = run("hour", events_path, tmp_path, "2024-10-03", 19, "--threshold", 50)
    assert "== top_addresses ==" in stdout and "evening" in stdout
    assert f"wrote heavy_rows: {tmp_path}/heavy_rows_20241003_1900_" in stdout


def test_parses_table_paths_and_list_arguments(run, odd_dir, tmp_path):
    current_path = f"{odd_dir}/site_hits.parquet"
    legacy_path = f"{odd_dir}/legacy_hits.parquet"
    stdout = run(
        "backfill",
        current_path,
        tmp_path,
        "--detectors",
        "missing_node",
        "multi_device",
    )
    assert stdout.count("wrote") == 2
    assert "note: legacy_hits: absent columns" in run(
        "normalize", current_path, legacy_path, tmp_path
    )
    assert "mixed" in run("accept-legacy", legacy_path, tmp_path)


def test_update_minutes_ingests_new_files_incrementally(run, tmp_path):
    for day in (3, 4):
        path = tmp_path / f"in/data_2024-10-0{day}.parquet"
        write_file(path, "site_hits", [make_hit()] * day, without=("file_name",))
        stdout = run("update-minutes", path.parent, tmp_path / "minutes", "--show", 5)
    assert "|7|2|data_2024-10-04.parquet|" in stdout.replace(" ", "")


def test_streaming_job_runs_on_replayed_feed(run, odd_dir, tmp_path):
    run(
        "search",
        f"{odd_dir}/site_hits.parquet",
        tmp_path / "usual",
        tmp_path,
        "--columns",
        "ip",
    )
    run("replay-feed", f"{odd_dir}/hit_feed.parquet", tmp_path / "feed")
    stdout = run(
        "live-search", tmp_path / "feed", tmp_path / "usual", tmp_path, "--show", 50
    )
    assert "only tagged" in stdout


def test_every_command_and_query_is_documented():
    root = Path(__file__).parent.parent
    for doc_path, names in (("README.md", COMMANDS), ("docs/queries.md", QUERIES)):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert not [
            name for name in names if not re.search(f"(`|hitwatch ){name}[` ]", text)
        ]


def test_query_prints_or_writes_results(run, spark, odd_dir, tmp_path):
    assert "hot" in run("query", "top_ips", odd_dir)
    run("query", "top_ips", odd_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_reports_can_be_printed_as_json(run, odd_dir):
    output = json.loads(run("traffic", f"{odd_dir}/site_hits.parquet", "--json"))
    assert output["reports"]["top_addresses"][0]["ip"] == "hot"
    assert "2024-10-03" in {row["date"] for row in output["reports"]["traffic"]}


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("page-order {events} {out} --session-column cookie", "cookie"),
        ("search {events} {out} {out} --columns colour", "no column colour"),
        ("score-intervals {events} {out} {out}", "no model found"),
        ("live-clean {out}/feed {out}", "does not exist"),
    ],
)
def test_reports_invalid_column_or_path(
    spark, odd_dir, tmp_path, capsys, arguments, message
):
    assert (
        main(
            arguments.format(
                events=f"{odd_dir}/site_hits.parquet", out=tmp_path
            ).split()
        )
        == 2
    )
    assert message in capsys.readouterr().err.splitlines()[-1]


def test_invalid_input_prints_error_without_traceback(spark, tmp_path, capsys):
    assert main(["traffic", str(tmp_path)]) == 2
    message = capsys.readouterr().err
    assert message == f"hitwatch traffic: no Parquet event file found at {tmp_path}\n"
