"""Test loads and upserts for correct output, idempotency and failure recovery."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hitwatch.jobs import backfill, incremental, ingest, schedule, spikes
from hitwatch.jobs.traffic import inspect_hour
from hitwatch.operators import intake
from hitwatch.plans import ingest_sql
from hitwatch.sources import catalog, filesystem
from hitwatch.sources.events import file_names, load_events
from hitwatch.sources.schedule import read_schedule
from hitwatch.sources.tables import AppendTable
from hitwatch.streaming.peaks import alert_on_spikes
from hitwatch.streaming.replay import replay
from tests.builders import at, make_hit, hits, write_file, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import measured


@pytest.fixture
def events(spark, odd_dir):
    return catalog.site_hits(spark, odd_dir)


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


@pytest.mark.parametrize(
    "update, sql",
    [
        (incremental.update_minute_table, ingest_sql.MINUTE_ACTIVITY_UPSERT_SQL),
        (incremental.update_bot_register, ingest_sql.BOT_REGISTER_UPSERT_SQL),
    ],
    ids=["minutes", "bot register"],
)
def test_files_are_counted_exactly_once_across_failures_and_reruns(
    events, odd_dir, tmp_path, fail_once, update, sql
):
    run_update = partial(update, events, str(tmp_path))
    files = file_names(events)
    run_update(files[:1])
    fail_once(filesystem, "publish")
    with pytest.raises(OSError):
        run_update(files[:3])
    for file_count in range(2, len(files) + 1):
        run_update(files[:file_count])
    files_before = list_data_files(tmp_path)
    assert_matches_sql(run_update().result, sql, odd_dir)
    assert list_data_files(tmp_path) == files_before


def test_incremental_visitor_summaries_match_full_load(events, tmp_path):
    update = partial(incremental.update_visitor_summaries, events)
    update(f"{tmp_path}/stepwise", file_names(events)[:2])
    assert_same_rows(
        update(f"{tmp_path}/stepwise").result, update(f"{tmp_path}/at_once").result
    )


def test_resumed_backfill_runs_only_unfinished_steps(
    events, odd_dir, tmp_path, fail_once
):
    run_backfill = partial(backfill.backfill, events, str(tmp_path), files_per_step=2)
    fail_once(filesystem, "publish", when="multi_device/commit=2")
    with pytest.raises(OSError):
        run_backfill()
    files_before = list_data_files(tmp_path)
    assert_matches_sql(
        run_backfill().result, ingest_sql.DAILY_DETECTOR_BACKFILL_SQL, odd_dir
    )
    new_commits = {
        str(file.parent.relative_to(tmp_path))
        for file in list_data_files(tmp_path) - files_before
    }
    assert new_commits == {"multi_device/commit=2", "multi_device/commit=3"}


def test_reprocessing_file_replaces_only_its_findings(spark, tmp_path):
    run_backfill = partial(
        backfill.backfill, output_dir=str(tmp_path), detectors=["missing_node"]
    )
    run_backfill(hits(spark, [make_hit(file_name=name, url="/old") for name in "abc"]))
    revised_rows = [make_hit(file_name=name, url="/new") for name in "aac"] + [
        make_hit(file_name="b")
    ]
    counts_df = run_backfill(hits(spark, revised_rows), redo=["a", "b"]).result
    assert_same_rows(counts_df.drop("detector"), [("a", 2), ("b", 0), ("c", 1)])
    findings_df = backfill.read_latest_findings(spark, str(tmp_path), "missing_node")
    assert_same_rows(findings_df, [("a", "/new", 2), ("c", "/old", 1)])


def test_backfill_rejects_unknown_detector(events, tmp_path):
    with pytest.raises(ValueError, match="hidden_bots"):
        backfill.backfill(events, str(tmp_path), ["ghosts"])


def test_merge_appends_late_events_only_to_affected_partitions(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    existing_rows = [make_hit(), make_hit(ts=at(days=1)), make_hit(ts=None)]
    ingest.merge_into_store(hits(spark, existing_rows), store_dir)
    files_before = list_data_files(store_dir)
    feed = hits(
        spark,
        [
            *existing_rows,
            make_hit(ip="late"),
            make_hit(ip="late"),
            make_hit(ts=at(days=2)),
        ],
    )
    ingest.merge_into_store(feed, store_dir)
    files_after = list_data_files(store_dir)
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        "date=2024-10-03",
        "date=2024-10-05",
    }
    rerun_df = ingest.merge_into_store(feed, store_dir).result
    assert rerun_df.agg(F.sum("inserted"), F.sum("stored_after")).first() == (0, 5)
    assert list_data_files(store_dir) == files_after


def test_rerun_completes_partial_merge(spark, odd_dir, tmp_path):
    feed = catalog.hit_feed(spark, odd_dir)
    store_dir = f"{tmp_path}/store"
    ingest.merge_into_store(feed.where("event = 'page_view'"), store_dir)
    ingest.merge_into_store(feed, store_dir)
    expected = """
        SELECT DISTINCT * EXCLUDE (delivery_id, received_ts), ts::DATE AS date FROM hit_feed"""
    assert_matches_sql(spark.read.parquet(store_dir), expected, odd_dir)


def test_merge_does_not_commit_task_output_from_aborted_run(spark, tmp_path):
    stale_task_dir = (
        tmp_path / "_temporary/0/task_202410030000_0001_m_000000/date=2024-10-03"
    )
    write_file(
        stale_task_dir / "part-00000.parquet",
        "site_hits",
        [make_hit()],
        without=("file_name",),
    )
    ingest.merge_into_store(hits(spark, [make_hit()]), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_cleaning_reports_row_counts(spark, tmp_path):
    rows = [
        make_hit(),
        make_hit(file_name="later"),
        make_hit(ua_is_bot=1),
        make_hit(ua_is_bot=2),
    ]
    hits(spark, rows).write.parquet(f"{tmp_path}/in.parquet")
    run = ingest.clean_events(spark, f"{tmp_path}/in.parquet", str(tmp_path))
    assert run.reports["row_counts"] == [
        {"rows_read": 4, "without_copies": 3, "without_bots": 2}
    ]


def test_no_rows_are_loaded_from_rejected_file(spark, odd_dir, tmp_path):
    run = ingest.accept_legacy_files(catalog.legacy_hits(spark, odd_dir), str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(run.outputs[n]) for n in ("accepted", "rejected")
    )
    assert dict(accepted_df.dtypes)["ts"] == "timestamp_ntz"
    assert_same_rows(
        accepted_df.groupBy("file_name").count(), [("good", 150), ("timeless", 150)]
    )
    (report,) = run.reports["rejected_files"]
    assert_same_rows(
        rejected_df.groupBy("file_name").sum("records"), [("mixed", report["bad_ts"])]
    )
    assert rejected_df.where("bad_value = 'now'").count() == 1


def test_normalization_preserves_rows_and_is_idempotent(
    spark, events, odd_dir, tmp_path, fail_once
):
    sources = {"site_hits": events, "legacy_hits": catalog.legacy_hits(spark, odd_dir)}
    ingest.normalize_layouts(
        {"site_hits": events.where("file_name = 'x y'")}, str(tmp_path)
    )
    fail_once(filesystem, "publish", when="quarantine")
    with pytest.raises(OSError):
        ingest.normalize_layouts(sources, str(tmp_path))
    for _ in range(2):
        run = ingest.normalize_layouts(sources, str(tmp_path))
    valid_count = assert_matches_sql(
        run.result, ingest_sql.MIXED_LAYOUT_NORMALIZE_SQL, odd_dir
    )
    quarantine_df = AppendTable(spark, run.outputs["quarantine"]).read()
    assert valid_count + quarantine_df.count() == sum(
        source.count() for source in sources.values()
    )
    assert_same_rows(
        quarantine_df.select("source", "reason").distinct(),
        [
            ("site_hits", "missing_ts"),
            ("legacy_hits", "missing_ts"),
            ("legacy_hits", "bad_ts"),
        ],
    )
    assert all(
        file.parent.name.startswith("date=")
        for file in list_data_files(run.outputs["events"])
    )
    assert (
        "legacy_hits: renamed columns: randpass_session_id -> randpas_session_id"
        in run.notes
    )


def test_date_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    df = hits(spark, [make_hit(ts=at(days=n % 3, seconds=n)) for n in range(120)])
    with measured(spark) as metrics:
        AppendTable(spark, str(tmp_path), partition_by=["date"]).add(
            intake.normalized("x", df)
        )
    assert metrics["written"] > 0 and metrics["held_by_writers"] == 0


def test_normalization_preserves_rows_when_task_dates_exceed_open_file_limit(
    spark, tmp_path
):
    timestamps = [at(days=n % 40, seconds=n) for n in range(120)]
    run = ingest.normalize_layouts(
        {"x": hits(spark, [make_hit(ts=ts) for ts in timestamps])}, str(tmp_path)
    )
    assert_same_rows(
        run.result.select("ts", "date"), [(ts, ts.date()) for ts in timestamps]
    )


def test_delivery_is_split_into_schedule_and_quarantine(spark, odd_dir, tmp_path):
    run = schedule.load_delivery(catalog.schedule_lines(spark, odd_dir), str(tmp_path))
    schedule_df, quarantine_df = (
        spark.read.parquet(run.outputs[n]) for n in ("schedule", "quarantine")
    )
    assert_same_rows(schedule_df, run.result.where("status = 'ok'").drop("status"))
    expected = f"""SELECT line_no, raw_line, status FROM ({ingest_sql.SCHEDULE_CSV_LOAD_SQL})
                   JOIN schedule_lines USING (line_no) WHERE status <> 'ok'"""
    assert_matches_sql(quarantine_df, expected, odd_dir)


def test_schedule_upsert_is_idempotent(spark, odd_dir, tmp_path):
    init_run = schedule.start_store(catalog.tv_schedule(spark, odd_dir), str(tmp_path))
    null_key_sql = (
        "SELECT * FROM tv_schedule WHERE start_ts IS NULL OR channel_id IS NULL"
    )
    assert_matches_sql(
        spark.read.parquet(init_run.outputs["set_aside"]), null_key_sql, odd_dir
    )
    lines_df = catalog.schedule_lines(spark, odd_dir)
    first_run, second_run = (
        schedule.apply_delivery(lines_df, str(tmp_path)) for _ in range(2)
    )
    assert {row.action for row in first_run.result.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(
        second_run.result, first_run.result.withColumn("action", lit("unchanged"))
    )
    reasons = {
        row.status
        for row in spark.read.parquet(first_run.outputs["set_aside"]).collect()
    }
    assert reasons == {"bad_shape", "bad_start", "bad_number", "no_slot"}


def test_spike_jobs_use_latest_stored_schedule(spark, tmp_path):
    store_dir = f"{tmp_path}/plan"
    output_dir = f"{tmp_path}/out"
    rows = [make_hit(ts=at(minutes=minute)) for minute in (0, 1, 1, 1, 2)]
    data_dir = write_tables(
        tmp_path,
        site_hits=rows,
        hit_feed=[
            row | {"delivery_id": n, "received_ts": row["ts"]}
            for n, row in enumerate(rows)
        ],
        tv_schedule=[
            dict(line_no=1, start_ts=at(), dur=600, event_type="Прочее", channel_id=1)
        ],
        schedule_lines=[
            dict(line_no=1, raw_line="2024-10-03 00:00:00,600,Final,Football,1")
        ],
    )
    events_path = f"{data_dir}/site_hits.parquet"

    def get_verdict(run) -> tuple:
        return tuple(run.result.select("matches", "verdict").first())

    schedule.start_store(catalog.tv_schedule(spark, data_dir), store_dir)
    assert get_verdict(
        spikes.explain_spikes(spark, events_path, store_dir, output_dir, peaks=1)
    ) == (1, "unjustified")
    slots_dir = schedule.apply_delivery(
        catalog.schedule_lines(spark, data_dir), store_dir
    ).outputs["slots"]
    assert get_verdict(
        spikes.explain_spikes(spark, events_path, store_dir, output_dir, peaks=1)
    ) == (1, "justified")
    (peak,) = spikes.export_peak_matches(
        spark, events_path, slots_dir, output_dir, peaks=1
    ).result.collect()
    assert [show.title for show in peak.matched_shows] == ["Final"]
    feed = replay(catalog.hit_feed(spark, data_dir), f"{tmp_path}/feed")
    assert get_verdict(
        alert_on_spikes(feed, read_schedule(spark, store_dir), output_dir)
    ) == (1, "justified")
    with pytest.raises(ValueError, match="line_no"):
        read_schedule(spark, f"{slots_dir}/commit=1")


def test_inspect_hour_prunes_store_partitions_but_scans_all_daily_files(
    spark, tmp_path
):
    rows = [make_hit(), make_hit(url="/"), make_hit(ts=at(days=1)), make_hit(ts=None)]
    ingest.merge_into_store(hits(spark, rows), f"{tmp_path}/store")
    input_files = load_events(
        spark, f"{tmp_path}/store", date=at().date()
    ).events.inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"date=2024-10-03"}
    write_file(
        tmp_path / "daily/data_2024-10-03.parquet",
        "site_hits",
        rows[:1],
        ("file_name",),
    )
    write_file(
        tmp_path / "daily/data_2024-10-06.parquet",
        "site_hits",
        rows[1:],
        ("file_name",),
    )

    def count_flagged_rows(source: str, date: str) -> int:
        run = inspect_hour(
            spark, f"{tmp_path}/{source}", f"{tmp_path}/out", date, 0, threshold=1
        )
        return run.result.count()

    assert (
        count_flagged_rows("store", "2024-10-03")
        == count_flagged_rows("daily", "2024-10-03")
        == 2
    )
    assert count_flagged_rows("store", "2024-10-09") == 0
