"""Test event and schedule readers, exports, stored tables and the shared staging directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitwatch.jobs.ingest import merge_into_store
from hitwatch.operators.cleaning import distinct_events
from hitwatch.session import NANOS_AS_LONG_SETTING
from hitwatch.sources import catalog, exports, filesystem, workspace
from hitwatch.sources import events as event_files
from hitwatch.sources.events import load_events
from hitwatch.sources.schedule import (
    parse_schedule_lines,
    read_schedule,
    read_schedule_lines,
)
from hitwatch.sources.schemas import SESSION, SITE_HITS
from hitwatch.sources.tables import AppendTable, KeyedTable
from tests.builders import at, make_hit, hits, write_file
from tests.compare import assert_same_rows


def write_daily_file(path: Path, rows: list[dict], *excluded_columns: str) -> str:
    return write_file(path, "site_hits", rows, without=("file_name", *excluded_columns))


@pytest.fixture
def daily_folder(tmp_path):
    write_daily_file(tmp_path / "data_2024-10-01.parquet", [make_hit(ua_header="x")])
    write_daily_file(
        tmp_path / "data_2024-10-02.parquet" / "part-0.parquet", [make_hit()] * 2
    )
    write_daily_file(
        tmp_path / "odd [name] + 100%.parquet", [make_hit()], "ua_header", "ua_is_bot"
    )
    # Synthetic test files that are deliberately corrupt.
    (tmp_path / "data_2024-10-03.parquet").write_text("this is not Parquet")
    (tmp_path / "data_2024-10-04.parquet").touch()
    return str(tmp_path)


def test_loads_directory_by_pattern_and_reports_unreadable_files(spark, daily_folder):
    result = load_events(spark, daily_folder)
    assert result.skipped == ["data_2024-10-03.parquet", "data_2024-10-04.parquet"]
    assert_same_rows(
        result.events.groupBy("file_name").count(), zip(result.loaded, (1, 2))
    )
    assert "skipped unreadable file data_2024-10-03.parquet" in result.warnings


def test_unmatched_pattern_loads_all_files_and_missing_columns_are_null(
    spark, daily_folder
):
    result = load_events(spark, daily_folder, pattern="DATA_*.parquet")
    assert sorted(result.events.columns) == sorted(SITE_HITS.names)
    incomplete_df = result.events.where("file_name = 'odd [name] + 100%.parquet'")
    assert_same_rows(
        incomplete_df.select("ip", "ua_header", "ua_is_bot"), [("a", None, None)]
    )
    assert (
        "absent columns: ua_is_bot, ua_header" in result.warnings and not result.absent
    )


@pytest.mark.parametrize(
    "path, rows", [("data_*-0[12].parquet", 3), ("data_2024-10-02.parquet", 2)]
)
def test_loads_glob_or_single_source(spark, daily_folder, path, rows):
    assert load_events(spark, f"{daily_folder}/{path}").events.count() == rows


@pytest.mark.parametrize(
    "path, error, message",
    [
        ("missing", FileNotFoundError, "no Parquet event file"),
        ("empty", FileNotFoundError, "no Parquet event file"),
        ("notes.txt", ValueError, "neither a .parquet file nor a folder"),
        ("data_2024-10-03.parquet", ValueError, "can be read"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, daily_folder, path, error, message
):
    Path(daily_folder, "empty").mkdir()
    Path(daily_folder, "notes.txt").touch()
    with pytest.raises(error, match=message):
        load_events(spark, f"{daily_folder}/{path}")


def test_batches_footer_reads_and_reports_corrupt_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(event_files, "FOOTER_JOBS", 3)
    for n in range(27):
        write_daily_file(tmp_path / f"data_{n:02}.parquet", [make_hit(session="s")])
    pq.write_table(
        pa.table({"randpass_session_id": ["s"]}), tmp_path / "data_20.parquet"
    )
    # Synthetic test files that are deliberately corrupt.
    (tmp_path / "data_04.parquet").write_text("this is not Parquet")
    (tmp_path / "data_13.parquet").write_text("")
    schema_spy = Mock(wraps=event_files._merged_schema)
    monkeypatch.setattr(event_files, "_merged_schema", schema_spy)
    result = load_events(spark, str(tmp_path))
    assert (
        result.skipped == ["data_04.parquet", "data_13.parquet"]
        and schema_spy.call_count == 15
    )
    assert_same_rows(
        result.events.select("file_name", SESSION), [(n, "s") for n in result.loaded]
    )


def test_file_name_filter_prunes_other_files(spark, daily_folder):
    events = load_events(spark, daily_folder).events
    # Deliberately corrupt this file so the scan fails if it is opened.
    Path(daily_folder, "data_2024-10-01.parquet").write_text("overwritten")
    assert len(events.where("file_name = 'data_2024-10-02.parquet'").collect()) == 2


def test_loads_event_store_like_daily_files(spark, tmp_path):
    merge_into_store(
        hits(spark, [make_hit(), make_hit(ts=at(days=1)), make_hit(ts=None)]),
        f"{tmp_path}/store",
    )
    events = load_events(spark, f"{tmp_path}/store").events
    assert events.count() == 3
    assert_same_rows(
        events.where("file_name = 'date=2024-10-03'").select("ts"), [(at(),)]
    )


def test_normalizes_mixed_legacy_and_current_schemas(spark, tmp_path):
    write_daily_file(
        tmp_path / "data_new.parquet", [make_hit(ua_is_bot=0, session="new", node_id=1)]
    )
    legacy_data = {
        "ts": ["2024-10-03T00:00:01", "soon", None],
        "ua_is_bot": ["1.0", "0.5", "True"],
        "randPASS_session_id": ["old"] * 3,
        "node_id": [2.0, float("nan"), 2.5],
        "ua_is_pc": [2, 0, None],
    }
    pq.write_table(pa.table(legacy_data), tmp_path / "data_old.parquet")
    result = load_events(spark, str(tmp_path))
    assert_same_rows(
        result.events.select("ts", "ua_is_bot", SESSION, "node_id", "ua_is_pc"),
        [
            (at(), 0, "new", 1, None),
            (at(seconds=1), 1, "old", 2, True),
            (None, 2, "old", None, False),
            (None, None, "old", None, None),
        ],
    )
    assert f"renamed columns: randPASS_session_id -> {SESSION}" in result.warnings


def test_casts_pandas_dtypes_to_event_schema(spark, tmp_path, settings):
    pandas_df = pd.DataFrame(
        {
            "ts": np.array(["2024-10-03T00:00:00.000001999", "NaT"], "datetime64[ns]"),
            "event": pd.Categorical(["page_view", None]),
            "ua_is_bot": [True, False],
            "ua_is_pc": np.array([1, 0], "uint8"),
            "randPAS_session_id": np.array([2**64 - 1, 0], "uint64"),
            "content_author_ids": ["[1, 2]", "nobody"],
            "title": [None, None],
        }
    )
    pandas_df.to_parquet(tmp_path / "data_1.parquet")
    with pytest.raises(ValueError, match=NANOS_AS_LONG_SETTING):
        load_events(spark, str(tmp_path))
    settings({NANOS_AS_LONG_SETTING: "true"})
    assert_same_rows(
        load_events(spark, str(tmp_path)).events.select(*pandas_df.columns),
        [
            (at(microseconds=1), "page_view", 1, True, str(2**64 - 1), [1, 2], None),
            (None, None, 0, False, "0", None, None),
        ],
    )


def test_deduplication_ignores_pandas_index(spark, tmp_path):
    pd.DataFrame({"ip": ["a"] * 3}, index=[7, 2, 3]).to_parquet(
        tmp_path / "data_1.parquet"
    )
    assert distinct_events(load_events(spark, str(tmp_path)).events).count() == 1


def test_reads_csv_schedule_by_column_name_in_file_order(spark, tmp_path):
    path = tmp_path / "plan.csv"
    path.write_text(
        "channel_id,extra,start_ts,dur,title,event_type\n"
        '1,x,2024-10-03 00:00:00,60.0,"two\nlines, ""quoted""",Прочее\n'
        ",y,tba,long,,\n",
        encoding="utf-8",
    )
    expected = [(2, at(), 60, 'two\nlines, "quoted"', "Прочее", 1), (3, *[None] * 5)]
    assert_same_rows(read_schedule(spark, str(path)), expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, as_if_huge):
    path = tmp_path / "delivery.csv"
    path.write_text("".join(f"line {n}\n" for n in range(1, 20_001)))
    lines_df = read_schedule_lines(spark, str(path))
    assert_same_rows(lines_df, [(n, f"line {n}") for n in range(1, 20_001)])


def test_schedule_line_gets_first_matching_status(spark):
    # Synthetic test lines that are deliberately malformed.
    statuses = {
        '2024-10-03 00:00:00,-60,"a, ""b""", c ,': "ok",
        "tba,long,a,b": "bad_shape",
        '2024-10-03 00:00:00,60,"cut,b,1': "bad_shape",
        "tba,long,a,b,1": "bad_start",
        "2024-10-03 00:00:00,60,a,b, 1": "bad_number",
    }
    lines_df = spark.createDataFrame(
        list(enumerate(statuses)), "line_no long, raw_line string"
    )
    rows = parse_schedule_lines(lines_df).orderBy("line_no").collect()
    assert {row.raw_line: row.status for row in rows} == statuses
    assert rows[0][3:] == (at(), -60, at(minutes=-1), 'a, "b"', " c ", None)


def test_events_round_trip_through_csv(spark, odd_dir, tmp_path):
    events = catalog.site_hits(spark, odd_dir)
    path = exports.write_csv(events, f"{tmp_path}/events")
    assert_same_rows(exports.read_csv(spark, path, events.schema), events)


def test_empty_dataframe_is_not_exported(spark, tmp_path):
    assert exports.write_csv_if_any(hits(spark, []), f"{tmp_path}/none") is None
    assert not list(tmp_path.iterdir())


def test_failed_commit_leaves_rows_and_progress_unchanged(spark, tmp_path, fail_once):
    AppendTable(spark, str(tmp_path)).add(spark.range(2), step=1)
    fail_once(filesystem, "publish")
    with pytest.raises(OSError):
        AppendTable(spark, str(tmp_path)).add(spark.range(5), step=2)
    reopened = AppendTable(spark, str(tmp_path))
    assert (reopened.progress, reopened.read().count()) == ({"step": 1}, 2)


def test_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    expected = {}
    for step in range(7):
        changes = {step: "new", step // 2: None, 99: f"step {step}"}
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
        table.add(spark.createDataFrame(changes.items(), "key long, value string"))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        assert table.read_with_commit().select("commit").distinct().count() <= 3
    lookup_keys_df = spark.createDataFrame([(99,), (99,), (-1,)], "key long")
    assert_same_rows(table.lookup(lookup_keys_df), [(99, "step 6")])


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = workspace.stage(spark.range(3))
    assert staged.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert staged.rows.count() == 3 and staged.size_bytes > 0


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with workspace.short_lived_stages(spark):
        temp_table = workspace.stage(spark.range(3))
        assert temp_table.rows.count() == 3
    assert not filesystem.exists(spark, temp_table.path)
    assert workspace.stage(spark.range(3)).rows.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
