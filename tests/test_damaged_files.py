"""Tests that jobs skip corrupt or invalid files entirely and report them. All corruption is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitwatch.cli import main
from hitwatch.jobs import bots, ingest, intervals, sessions, traffic
from hitwatch.sources import events as event_files
from hitwatch.sources.damage import skipping_damaged_files
from hitwatch.sources.events import load_events
from tests.builders import at, make_hit, write_file
from tests.compare import assert_same_rows

ROWS = [
    make_hit(ts=at(seconds=9 * n), ip=f"ip{n % 7}", session="s", url=f"/{n}")
    for n in range(1000)
]

JOBS = {
    "list-files": lambda spark, input_dir, output_dir: ingest.list_daily_files(
        spark, input_dir
    ),
    "bots": bots.find_hidden_bots,
    "intervals": intervals.find_odd_intervals,
    "nights": traffic.inspect_nights,
    "traffic": lambda spark, input_dir, output_dir: traffic.summarise_traffic(
        spark, input_dir
    ),
    "devices": lambda spark, input_dir, output_dir: sessions.profile_devices(
        spark, input_dir
    ),
}


def write_daily_file(path: Path, *omitted_columns: str) -> Path:
    return Path(
        write_file(path, "site_hits", ROWS, without=("file_name", *omitted_columns))
    )


def corrupt_last_row_group(path: Path, only: str | None = None) -> None:
    """Corrupt the pages of the last row group, leaving the footer intact."""
    content = bytearray(path.read_bytes())
    footer = pq.read_metadata(path)
    for chunk in map(
        footer.row_group(footer.num_row_groups - 1).column, range(footer.num_columns)
    ):
        if only in (None, chunk.path_in_schema):
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            size = 12
            content[start : start + size] = b"\xff" * size
    path.write_bytes(content)


@pytest.mark.parametrize("name", JOBS)
def test_job_processes_only_valid_files(spark, tmp_path, name):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    expected = JOBS[name](
        spark, str(write_daily_file(input_dir / "data_1.parquet")), output_dir
    ).result.collect()
    write_daily_file(input_dir / "data_2 [a b].parquet" / "part-0.parquet")
    corrupt_last_row_group(
        write_daily_file(input_dir / "data_2 [a b].parquet" / "part-1.parquet")
    )
    expected_notes = ["skipped unreadable file data_2 [a b].parquet"]
    if name != "list-files":
        write_daily_file(input_dir / "data_3.parquet", "ts")
        expected_notes.append("skipped file data_3.parquet, which has no ts column")
    run = JOBS[name](spark, str(input_dir), output_dir)
    assert expected and run.notes[: len(expected_notes)] == expected_notes
    assert_same_rows(run.result, expected)


def test_job_fails_when_all_files_are_corrupt(spark, tmp_path, capsys):
    corrupt_last_row_group(write_daily_file(tmp_path / "in/data_1.parquet"))
    assert main(["update-minutes", f"{tmp_path}/in", f"{tmp_path}/minutes"]) == 2
    assert "none of the 1 event files" in capsys.readouterr().err


def test_errors_unrelated_to_corruption_propagate(spark, tmp_path):
    file_to_delete = [write_daily_file(tmp_path / f"data_{n}.parquet") for n in (1, 2)][
        0
    ]

    @skipping_damaged_files
    def job():
        events_df = load_events(spark, str(tmp_path)).events
        file_to_delete.unlink(missing_ok=True)
        return events_df.collect()

    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        job()


def test_parses_iso_timestamps_without_timezone_conversion(spark, tmp_path):
    expected_by_input = {
        "2024-10-03T19:00:00Z": at(hours=19),
        "2024-10-03T19:00:00.25+03:00": at(hours=19, seconds=0.25),
        "2024-10-03 19:00:00.000001999-0800": at(hours=19, microseconds=1),
        "2024-10-03T19:30": at(hours=19.5),
        "2024-10-03": at(),
        "": None,
    }
    pq.write_table(
        pa.table({"ts": list(expected_by_input)}), tmp_path / "data_1.parquet"
    )
    events_df = load_events(spark, str(tmp_path), needs_times=True).events
    assert [row.ts for row in events_df.collect()] == list(expected_by_input.values())


def test_skips_files_with_missing_or_invalid_ts_among_many_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_files, "FOOTER_JOBS", 2)
    for n in range(6):
        write_daily_file(tmp_path / f"data_{n} 100%.parquet", *["ts"] * (n == 1))
    raw_timestamps = ["2024-10-03T00:00:00", "2024-02-30T00:00:00", "03.10.2024", None]
    pq.write_table(pa.table({"ts": raw_timestamps}), tmp_path / "data_6.parquet")
    loaded = load_events(spark, str(tmp_path), needs_times=True)
    assert loaded.events.count() == 5 * len(ROWS)
    assert loaded.warnings == [
        "skipped file data_1 100%.parquet, which has no ts column",
        "skipped file data_6.parquet, in which 2 times cannot be read",
    ]


def test_validated_ingest_reports_first_failure_per_source(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_daily_file(input_dir / "sound.parquet")
    write_daily_file(input_dir / "timeless.parquet", "ts")
    write_file(input_dir / "empty.parquet", "site_hits", [], without=("file_name",))
    corrupt_last_row_group(write_daily_file(input_dir / "torn.parquet"), only="url")
    corrupt_last_row_group(
        write_daily_file(input_dir / "torn and timeless.parquet", "ts"), only="url"
    )
    pq.write_table(
        pa.table({"ts": ["2024-10-03", "undefined"]}), input_dir / "garbled.parquet"
    )
    run = ingest.take_in_checked(spark, str(input_dir), f"{tmp_path}/out")
    assert_same_rows(
        run.result,
        [
            ("sound.parquet", "loaded", 1000, 1000, at(), at(seconds=9 * 999)),
            ("empty.parquet", "loaded", 0, 0, None, None),
            ("timeless.parquet", "no_ts", 0, 0, None, None),
            ("torn.parquet", "unreadable", 0, 0, None, None),
            ("torn and timeless.parquet", "unreadable", 0, 0, None, None),
            ("garbled.parquet", "bad_ts", 0, 0, None, None),
        ],
    )
    assert sum(source["bad_times"] for source in run.reports["rejected"]) == 1
    assert list(map(str, (tmp_path / "out").iterdir())) == [run.outputs["events"]]
    assert spark.read.parquet(run.outputs["events"]).count() == len(ROWS)
