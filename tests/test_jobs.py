"""Tests for detector job outputs, reports and input validation."""

import csv
from pathlib import Path

import pytest

from hitwatch.jobs import bots, content, intervals, sessions, spikes, traffic
from hitwatch.sources import catalog
from tests.builders import at, make_hit, write_file
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def daily(tmp_path):
    """Provide a helper that writes a daily file, optionally omitting columns, and returns its directory."""

    def write(rows: list[dict], *omitted_columns: str) -> str:
        path = tmp_path / "in/data_2024-10-03.parquet"
        write_file(path, "site_hits", rows, ("file_name", *omitted_columns))
        return str(tmp_path / "in")

    return write


def read_csv_rows(directory: str) -> list[dict]:
    rows = []
    for part_path in sorted(Path(directory).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_spikes_are_classified_and_exported(spark, daily, tmp_path, out):
    views = [
        make_hit(ts=at(minutes=m))
        for m, n in enumerate([1, 4, 3, 2, 1])
        for _ in range(n)
    ]
    shows = [
        dict(line_no=9, start_ts=at(), dur=60, title="late", event_type="match"),
        dict(
            line_no=2, start_ts=at(minutes=1), dur=0, title="early", event_type="match"
        ),
        dict(line_no=1, start_ts=at(minutes=1), dur=60, event_type="Прочее"),
    ]
    inputs = daily(views), write_file(tmp_path / "plan.parquet", "tv_schedule", shows)
    run = spikes.explain_spikes(spark, *inputs, out, peaks=3)
    assert [tuple(row.values())[1:6] for row in run.reports["peaks"]] == [
        (4, 4, 3, "justified", "early"),
        (3, None, 1, "unjustified", None),
        (2, None, 0, "unmatched", None),
    ]
    assert run.reports["popular_types"] == [
        {"event_type": "match", "programmes": 2, "place": 1}
    ]
    assert [row["local_max"] for row in read_csv_rows(run.outputs["minutes"])] == [
        "",
        "4",
        "",
        "",
        "",
    ]
    assert [
        r["matched_shows"].count("title") for r in read_csv_rows(run.outputs["peaks"])
    ] == [3, 1, 0]
    assert (
        spikes.explain_spikes(
            spark, *inputs, out, local_maxima_only=True
        ).result.count()
        == 1
    )


def test_explain_spikes_requires_schedule(spark, daily, out):
    with pytest.raises(FileNotFoundError, match="no schedule"):
        spikes.explain_spikes(spark, daily([make_hit()]), f"{out}/plan.csv", out)


def test_bots_are_reported_and_exported_with_all_columns(spark, daily, out):
    rows = (
        [make_hit(ip="busy")] * 4
        + [make_hit(ip="calm")] * 3
        + [make_hit(ip=None, ua_is_bot=1)]
    )
    rows += [
        make_hit(ip="agent", ua_header="WebCrawler"),
        make_hit(ip="agent"),
        make_hit(ip="tag", ua_is_bot=2),
    ]
    run = bots.find_hidden_bots(spark, daily(rows), out, threshold=3)
    (totals,) = run.reports["totals"]
    assert [totals[name] for name in ("records", "humans", "tagged", "hidden")] == [
        10,
        4,
        1,
        5,
    ]
    assert run.reports["rows_per_hour"] == [{"hour": 0, "requests": 10}]
    assert [row["ip"] for row in run.reports["top_bots"]] == ["busy", "agent", "tag"]
    exported = read_csv_rows(run.outputs["bots"])
    assert len(exported) == 6 and "content_author_ids" in exported[0]


def test_no_bots_or_export_without_bot_flag_and_user_agent_columns(spark, daily, out):
    run = bots.find_hidden_bots(
        spark, daily([make_hit()], "ua_is_bot", "ua_header"), out
    )
    assert run.result.count() == 0 and not run.outputs and not Path(out).exists()


@pytest.mark.parametrize(
    "options", [{"minutes": 0}, {"contamination": 0.009}, {"contamination": 0.6}]
)
def test_rejects_invalid_interval_options(spark, daily, out, options):
    with pytest.raises(ValueError):
        intervals.find_odd_intervals(spark, daily([make_hit()]), out, **options)


def test_anomalous_intervals_are_exported_only_when_present(spark, daily, out):
    baseline_rows = [make_hit(ts=at(minutes=7 * n)) for n in range(40)]
    baseline_run = intervals.find_odd_intervals(
        spark, daily(baseline_rows), out, minutes=7
    )
    assert list(baseline_run.outputs) == ["intervals"] and baseline_run.notes == [
        "no interval stands out"
    ]
    run = intervals.find_odd_intervals(
        spark, daily(baseline_rows + [make_hit()] * 50), out, minutes=7
    )
    assert len(read_csv_rows(run.outputs["intervals"])) == 40
    assert [row["requests"] for row in read_csv_rows(run.outputs["anomalies"])] == [
        "51"
    ]
    assert [row["anomalies"] for row in run.reports["summary"]] == [1, 1]
    assert run.reports["top_anomalies"][0]["requests"] == 51


def test_saved_model_scores_with_training_interval_width(spark, odd_dir, out):
    events_path = catalog.table_path(odd_dir, "site_hits")
    training_run = intervals.train_then_score(
        spark, events_path, f"{out}/model", minutes=15
    )
    scoring_run = intervals.score_intervals(spark, events_path, f"{out}/model", out)
    assert_same_rows(scoring_run.result, training_run.result.drop("is_new"))


def test_traffic_summary_reports_top_ips(spark, daily):
    run = traffic.summarise_traffic(
        spark, daily([make_hit(), make_hit(ip="b"), make_hit(ip="b")], "ua_is_bot")
    )
    top_ips = run.reports["top_addresses"]
    assert [(row["ip"], row["requests"]) for row in top_ips] == [("b", 2), ("a", 1)]
    assert {row["bots"] for row in run.reports["traffic"]} == {0}


def test_night_heavy_hitter_export_includes_bot_and_human_rows(spark, daily, out):
    rows = [make_hit(ts=at(hours=h)) for h in (23, 0, 1.99, 2, 12)] + [
        make_hit(ua_is_bot=-1),
        make_hit(ip="b"),
    ]
    run = traffic.inspect_nights(
        spark, daily(rows), out, start_hour=23, end_hour=1, threshold=2
    )
    assert "night_2300_0159_" in run.outputs["heavy_rows"]
    exported = sorted(
        (row["hour"], row["is_bot"]) for row in read_csv_rows(run.outputs["heavy_rows"])
    )
    assert exported == [("0", "false"), ("0", "true"), ("1", "false"), ("23", "false")]
    assert {row["level"] for row in run.reports["traffic"]} == {"total", "date", "hour"}
    assert [tuple(row.values()) for row in run.reports["heavy_hitters"]] == [
        (False, 1, 3.0, 3)
    ]


def test_empty_night_window_adds_note_or_raises_in_strict_mode(spark, daily, out):
    input_dir = daily([make_hit(ts=at(hours=8))])
    run = traffic.inspect_nights(spark, input_dir, out)
    assert "no rows" in run.notes[0] and not run.outputs and run.result.count() == 0
    with pytest.raises(ValueError, match="no rows"):
        traffic.inspect_nights(spark, input_dir, out, strict=True)


def test_inspect_hour_reports_only_requested_hour(spark, daily, out):
    rows = [
        make_hit(),
        make_hit(),
        make_hit(ip="b", ua_is_bot=1),
        make_hit(ts=at(hours=1)),
        make_hit(ts=at(days=1)),
    ]
    run = traffic.inspect_hour(spark, daily(rows), out, "2024-10-03", 0)
    (metrics,) = run.reports["traffic"]
    names = "requests", "unique_ips", "bots", "requests_per_ip"
    assert [metrics[name] for name in names] == [3, 2, 1, 1.5]
    top_ips = run.reports["top_addresses"]
    assert [(row["ip"], row["is_bot"]) for row in top_ips] == [
        ("a", False),
        ("b", True),
    ]
    assert not run.outputs


@pytest.mark.parametrize(
    "date, hour", [("03.10.2024", 0), ("2024-02-30", 0), ("2024-10-03", 24)]
)
def test_rejects_invalid_date_or_hour(spark, daily, out, date, hour):
    with pytest.raises(ValueError):
        traffic.inspect_hour(spark, daily([make_hit()]), out, date, hour)


def test_page_order_reports_each_cleaning_step(spark, daily, out):
    pages = [
        make_hit(ts=at(seconds=s), url="s", number=n)
        for s, n in enumerate([1, 2, 5, 1])
    ]
    rows = [
        *pages,
        pages[0],
        make_hit(url="s", number=9, ua_is_bot=1),
        make_hit(url="s"),
    ]
    run = sessions.check_page_order(spark, daily(rows), out, "ip", "url")
    assert_same_rows(
        run.result, [("a", "s", 2, 5, 2, 3, "skip"), ("a", "s", 3, 1, 5, -4, "reset")]
    )
    assert run.reports["row_counts"] == [
        {"rows_read": 7, "without_copies": 6, "without_bots": 5, "dropped_for_nulls": 1}
    ]
    assert [row["record_percent"] for row in run.reports["shares"]] == [20, 20, 60]


def test_profile_devices_supports_legacy_schema_and_reports_flag_conflicts(
    spark, tmp_path
):
    row = dict(
        ts="2024-10-03 05:00:00", randpass_session_id="s", ua_is_pc=1, ua_is_mobile=1
    )
    path = write_file(
        tmp_path / "old.parquet", "legacy_hits", [row], without=("file_name",)
    )
    run = sessions.profile_devices(spark, path)
    assert_same_rows(run.result, [("old.parquet", 1, 1.0, 1.0, 0.0, 1.0, 0.0, 1, 0, 1)])
    assert [
        (row["hour"], row["sessions"]) for row in run.reports["sessions_per_hour"]
    ] == [(5, 1)]
    assert "more than one device flag" in run.notes[-1]


def test_missing_node_id_check_uses_available_columns(spark, daily, out):
    rows = [
        make_hit(url="/a"),
        make_hit(content_author_ids=[1, None]),
        make_hit(url="/b", node_id=1),
        make_hit(),
    ]
    run = content.find_missing_node_ids(spark, daily(rows, "title"), out)
    assert run.notes == ["absent columns: title"]
    populated_counts = {
        row["column_name"]: row["filled"] for row in run.reports["filled_columns"]
    }
    assert (
        "title" not in populated_counts
        and populated_counts["url"] == populated_counts["content_author_ids"] == 1
    )
    assert run.reports["top_urls"] == [{"url": "/a", "problem_rows": 1, "place": 1}]
    author_ids = [
        row["content_author_ids"] for row in read_csv_rows(run.outputs["problem_rows"])
    ]
    assert sorted(author_ids) == ["", "[1,null]"]


def test_missing_node_id_check_requires_node_id_column(spark, daily, out):
    with pytest.raises(ValueError, match="node_id"):
        content.find_missing_node_ids(spark, daily([make_hit()], "node_id"), out)


def test_exports_legacy_rows_with_missing_node_ids(spark, odd_dir, out):
    run = content.count_missing_node_ids(catalog.legacy_hits(spark, odd_dir), out)
    assert "content_author_ids" in run.notes[0]
    missing_id_count = sum(row.problem_rows for row in run.result.collect())
    assert len(read_csv_rows(run.outputs["problem_rows"])) == missing_id_count


def test_recovery_fills_only_unambiguous_ids_and_keeps_every_row(
    spark, odd_dir, as_if_huge, out
):
    run = content.recover_node_ids(spark, catalog.table_path(odd_dir, "site_hits"), out)
    repaired_df = spark.read.parquet(run.outputs["events"])
    expected_sql = """
        SELECT h.* REPLACE (coalesce(node_id, only_id) AS node_id),
               node_id IS NULL AND only_id IS NOT NULL AS node_id_repaired
        FROM site_hits h LEFT JOIN (SELECT url, min(node_id) AS only_id FROM site_hits GROUP BY url
                                    HAVING count(DISTINCT node_id) = 1) USING (url)"""
    assert_matches_sql(repaired_df, expected_sql, odd_dir)
    assert repaired_df.where("node_id_repaired").count() == 1
