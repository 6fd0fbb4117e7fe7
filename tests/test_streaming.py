"""Streaming results are independent of micro-batch boundaries, restarts and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData

from hitwatch.plans import live, live_sql
from hitwatch.sources import catalog, filesystem
from hitwatch.sources.events import load_events
from hitwatch.streaming import bots, hygiene, intervals, outages, peaks, sessions
from hitwatch.streaming.feed import Feed
from hitwatch.streaming.replay import replay
from tests import odd_tables
from tests.builders import at, make_hit, hits, write_file
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_tuples

DELIVERIES = sorted(
    odd_tables.build_tables()["hit_feed"], key=lambda row: row["delivery_id"]
)


@pytest.fixture
def jobs(spark, odd_dir):
    """Map each query name to a streaming job that takes a feed and an output directory."""
    schedule = catalog.tv_schedule(spark, odd_dir)
    history = catalog.site_hits(spark, odd_dir)
    return {
        "stream_clean_hits": hygiene.clean_feed,
        "stream_missing_nodes": hygiene.route_missing_nodes,
        "stream_minute_page_views": peaks.track_minutes,
        "stream_spike_alerts": lambda feed, out: peaks.alert_on_spikes(
            feed, schedule, out
        ),
        "stream_heavy_hitters": bots.alert_on_heavy_hitters,
        "stream_hidden_bot_alerts": bots.alert_on_hidden_bots,
        "stream_page_order": sessions.watch_page_order,
        "stream_outage_alerts": outages.alert_on_outages,
        "stream_visitor_sessions": sessions.cut_visits,
        "stream_interval_features": intervals.track_intervals,
        "stream_interval_scoring": lambda feed, out: intervals.score_live_intervals(
            feed, history, out
        ),
    }


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    (tmp_path / "feed").mkdir()
    return Feed(spark, str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def append_feed_file(feed: Feed, rows: list[dict]) -> None:
    """Atomically add the next Parquet file to the feed, simulating a collector."""
    file_index = len(list(Path(feed.folder).glob("*.parquet")))
    staging_path = write_file(Path(feed.folder, "_draft"), "hit_feed", rows)
    os.utime(staging_path, (time.time() - 100 + file_index,) * 2)
    os.rename(staging_path, f"{feed.folder}/{file_index}.parquet")


def make_on_time_deliveries(rows: list[dict]) -> list[dict]:
    return [
        row | {"delivery_id": n, "received_ts": row["ts"]} for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "name", [name for name in vars(live) if name.startswith("stream_")]
)
def test_restart_from_checkpoint_produces_same_result(
    spark, odd_dir, jobs, feed, out, name
):
    for start, end in [(0, 700), (700, 701), (701, 1100)]:
        append_feed_file(feed, DELIVERIES[start:end])
    jobs[name](feed, out)
    for start, end in [(1100, 1300), (1300, None)]:
        append_feed_file(feed, DELIVERIES[start:end])
    jobs[name](feed, out)
    feed.close()
    final_rows = to_sorted_tuples(jobs[name](feed, out).result)
    assert_same_rows(getattr(live, name)(spark, odd_dir), final_rows)
    assert_same_rows(jobs[name](feed, out).result, final_rows)


@pytest.mark.parametrize("after_effect", [False, True])
@pytest.mark.parametrize(
    "name, commit",
    [
        ("stream_minute_page_views", "minutes/commit=2"),
        ("stream_spike_alerts", "alerts/commit=2"),
        ("stream_heavy_hitters", "alerts/commit=1"),
        ("stream_hidden_bot_alerts", "alerts/commit=2"),
        ("stream_page_order", "stretches/commit=2"),
        ("stream_page_order", "anomalies/commit=1"),
        ("stream_outage_alerts", "alerts/commit=2"),
    ],
)
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, odd_dir, jobs, tmp_path, out, fail_once, name, commit, after_effect
):
    order_by = "delivery_id" if "hidden" in name else "received_ts"
    feed = replay(
        catalog.hit_feed(spark, odd_dir), f"{tmp_path}/feed", order_by, batches=3
    )
    fail_once(filesystem, "publish", when=commit, after_effect=after_effect)
    with pytest.raises(StreamingQueryException):
        jobs[name](feed, out)
    assert not spark.streams.active
    expected_sql = getattr(live_sql, f"{name.upper()}_SQL")
    assert_matches_sql(jobs[name](feed, out).result, expected_sql, odd_dir)


@pytest.mark.parametrize("order_by", ["received_ts", "delivery_id"])
@pytest.mark.parametrize("is_ordered", [False, True])
def test_replay_delivers_all_rows_in_order(
    spark, tmp_path, as_if_huge, order_by, is_ordered
):
    for n in range(6):
        rows = DELIVERIES[400 * n : 400 * (n + 1)] if is_ordered else DELIVERIES[n::6]
        write_file(
            tmp_path / f"hit_feed.parquet/{5 * n % 6}.parquet", "hit_feed", rows[::-1]
        )
    feed = replay(
        catalog.hit_feed(spark, str(tmp_path)), f"{tmp_path}/replayed", order_by
    )
    files = sorted(Path(feed.folder).glob("part-*"), key=os.path.getmtime)
    keys_per_file = [
        sorted(pq.read_table(file)[order_by].to_pylist()) for file in files
    ]
    assert sum(keys_per_file, []) == [row[order_by] for row in DELIVERIES]
    assert (sum(map(bool, keys_per_file)) == 6) == is_ordered


def test_interval_is_emitted_only_after_watermark_passes(feed, out):
    append_feed_file(
        feed,
        make_on_time_deliveries(
            [
                make_hit(),
                make_hit(ts=at(minutes=5)),
                make_hit(ts=at(hours=2, minutes=6)),
            ]
        ),
    )
    emitted_df = intervals.track_intervals(feed, out).result
    assert [row.time_interval for row in emitted_df.collect()] == [at()]
    feed.close()
    assert intervals.track_intervals(feed, out).result.count() == 3


def test_smaller_tolerance_finalizes_intervals_earlier(feed, out):
    rows = make_on_time_deliveries([make_hit(), make_hit(ts=at(minutes=8))])
    append_feed_file(
        feed,
        [*rows, make_hit(ts=at(minutes=4), delivery_id=2, received_ts=at(minutes=8))],
    )
    run = intervals.track_intervals(replace(feed, tolerance_seconds=60), out)
    assert_same_rows(run.result.select("time_interval", "requests"), [(at(), 1)])


def test_out_of_order_feed_fails_job_and_retries(feed, out):
    append_feed_file(feed, make_on_time_deliveries([make_hit(ts=at(hours=9))]))
    assert not intervals.track_intervals(feed, out).notes
    append_feed_file(feed, make_on_time_deliveries([make_hit()]))
    for _ in range(2):
        with pytest.raises(ValueError, match="out of arrival order"):
            intervals.track_intervals(feed, out)


@pytest.mark.parametrize(
    "name, stream",
    [("stream_hidden_bot_alerts", "alerts"), ("stream_page_order", "anomalies")],
)
def test_batch_does_not_reread_files_from_earlier_batches(
    spark, jobs, feed, out, name, stream
):
    rows = [
        make_hit(ip=f"ip{n}", visitor="v", session=f"s{n}", number=1)
        for n in range(300)
    ]
    rows += [make_hit(ip="ip0")] * 99 + [
        make_hit(ts=at(hours=3), visitor="w", session="s", number=1)
    ]
    *earlier_rows, last_row = make_on_time_deliveries(
        [*rows, rows[0] | make_hit(ip="ip0", ts=at(hours=3), number=2**62 + 1)]
    )
    append_feed_file(feed, earlier_rows)
    jobs[name](feed, out)
    assert (
        spark.read.format("statestore").load(f"{out}/checkpoints/{stream}").count()
        >= 300
    )
    # Deliberately corrupt these files so the job fails if it reads them again.
    for file in [Path(feed.folder, "0.parquet"), *Path(out).glob("stretches/*/part-*")]:
        file.write_text("overwritten")
    append_feed_file(feed, [last_row])
    feed.close()
    (result_row,) = jobs[name](feed, out).result.collect()
    assert result_row[-2:] in [("volume", 101), (2**62, "skip")]


def test_threshold_above_spark_window_group_limit_finds_exact_delivery(feed, out):
    rows = make_on_time_deliveries([make_hit()] * 1500)
    for batch_rows in (rows[:300], rows[:299:-1]):
        append_feed_file(feed, batch_rows)
    run = bots.alert_on_hidden_bots(feed, out, threshold=1200)
    assert_same_rows(run.result, [("a", 1200, at(), "volume", 1201)])


def test_outage_alert_is_emitted_immediately_and_closed_on_recovery(feed, out):
    def process_batch(*arrivals: tuple[float, bool]) -> list:
        timestamped_arrivals = [
            (at(minutes=minute), is_fresh) for minute, is_fresh in arrivals
        ]
        append_feed_file(
            feed,
            [
                make_hit(received_ts=ts, ts=ts if is_fresh else None)
                for ts, is_fresh in timestamped_arrivals
            ],
        )
        return to_sorted_tuples(outages.alert_on_outages(feed, out).result)

    assert (
        process_batch(
            (-9, False), (0, True), (5, True), (5, False), (7, False), (10, False)
        )
        == []
    )
    assert process_batch((11, False), (11, False)) == [
        (at(minutes=5), at(minutes=10), None, 4)
    ]
    assert process_batch((11, True)) == [
        (at(minutes=5), at(minutes=10), at(minutes=11), 2)
    ]


def test_wall_clock_timeout_raises_outage_alert_and_delayed_rows_withdraw_it(
    spark, feed, out
):
    def wait_for_statuses(commit: int) -> list[str]:
        deadline = time.monotonic() + 90
        while not Path(out, f"alerts/commit={commit}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)
        return [
            row.status
            for row in spark.read.parquet(f"{out}/alerts/commit={commit}").collect()
        ]

    polling_feed = replace(feed, poll_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            outages.alert_on_outages, polling_feed, out, silence_seconds=2
        )
        try:
            append_feed_file(feed, make_on_time_deliveries([make_hit()]))
            assert wait_for_statuses(2) == ["suspected"]
            append_feed_file(
                feed, make_on_time_deliveries([make_hit(ts=at(seconds=1))])
            )
            assert wait_for_statuses(3) == ["withdrawn"]
        finally:
            feed.close()
        assert future.result(timeout=90).result.collect() == []


def test_heavy_hitter_is_reported_before_window_closes(feed, out):
    for expected_requests in (3, 6):
        append_feed_file(feed, make_on_time_deliveries([make_hit()] * 3))
        run = bots.alert_on_heavy_hitters(feed, out, threshold=2, slide="1 hour")
        assert_same_rows(run.result, [(at(), "a", False, expected_requests)])


def test_late_row_merges_sessions_and_gap_equal_to_timeout_does_not_split(feed, out):
    timestamps = [at(), at(minutes=60), at(minutes=90, microseconds=1)]
    append_feed_file(
        feed,
        make_on_time_deliveries([make_hit(ts=ts, visitor="v") for ts in timestamps]),
    )
    append_feed_file(
        feed,
        [
            make_hit(
                ts=at(minutes=30),
                visitor="v",
                delivery_id=3,
                received_ts=at(minutes=90),
            )
        ],
    )
    feed.close()
    visits_df = sessions.cut_visits(feed, out).result.select("first_ts", "requests")
    assert_same_rows(visits_df, [(timestamps[0], 3), (timestamps[2], 1)])


def test_early_late_and_null_timestamp_rows_are_quarantined_with_reason(
    spark, feed, out
):
    offsets = [3600, -3600, 3600.000001, -3600.000001]
    rows = [
        make_hit(ts=ts) for ts in (*(at(seconds=offset) for offset in offsets), None)
    ]
    append_feed_file(
        feed,
        [row | {"delivery_id": n, "received_ts": at()} for n, row in enumerate(rows)],
    )
    feed.close()
    run = hygiene.clean_feed(feed, out)
    rejected_df = spark.read.parquet(run.outputs["untimely"]).select(
        "delivery_id", "reason"
    )
    assert_same_rows(rejected_df, [(2, "early"), (3, "late"), (4, "no_ts")])
    date_partitions = {
        partition_dir.name
        for partition_dir in Path(run.outputs["events"]).glob("date=*")
    }
    assert date_partitions == {"date=2024-10-02", "date=2024-10-03"}


def test_deduplication_state_is_evicted_after_watermark_passes(spark, feed, out):
    append_feed_file(
        feed,
        make_on_time_deliveries(
            [make_hit(), make_hit(), make_hit(ts=at(hours=1)), make_hit(ts=at(hours=3))]
        ),
    )
    assert hygiene.clean_feed(feed, out).result.count() == 1
    assert (
        spark.read.format("statestore").load(f"{out}/checkpoints/events").count() == 2
    )
    feed.close()
    assert hygiene.clean_feed(feed, out).result.count() == 3


def test_batch_jobs_read_only_committed_stream_files(spark, feed, out):
    append_feed_file(
        feed, make_on_time_deliveries([make_hit(), make_hit(ts=at(days=1))])
    )
    feed.close()
    events_dir = hygiene.clean_feed(feed, out).outputs["events"]
    orphan_file = Path(events_dir, "date=2024-10-03", "part-of-a-failed-batch.parquet")
    write_file(orphan_file, "site_hits", [make_hit()], without=("file_name",))
    assert load_events(spark, events_dir).events.count() == 2
    assert load_events(spark, events_dir, date=at().date()).events.count() == 1


def test_quarantined_rows_list_non_null_columns(spark, feed, out):
    append_feed_file(
        feed,
        make_on_time_deliveries(
            [
                make_hit(url="", content_author_ids=[]),
                make_hit(url="/", node_id=1),
                make_hit(),
            ]
        ),
    )
    run = hygiene.route_missing_nodes(feed, out)
    quarantined_df = spark.read.parquet(run.outputs["quarantined"])
    assert [row.filled for row in quarantined_df.collect()] == [
        ["url", "content_author_ids"]
    ]


def test_restarted_stream_reuses_trained_model(spark, odd_dir, feed, out):
    append_feed_file(
        feed, make_on_time_deliveries([make_hit(), make_hit(ts=at(hours=3))])
    )
    intervals.score_live_intervals(feed, catalog.site_hits(spark, odd_dir), out)
    feed.close()
    scored_df = intervals.score_live_intervals(
        feed, hits(spark, [make_hit()]), out
    ).result
    first, second = scored_df.select("score", "cutoff").collect()
    assert first == second


def test_polling_job_consumes_feed_until_closed(spark, feed, out):
    polling_feed = Feed(spark, feed.folder, poll_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(intervals.track_intervals, polling_feed, out)
        try:
            append_feed_file(
                feed, make_on_time_deliveries([make_hit(), make_hit(ts=at(hours=3))])
            )
            deadline = time.monotonic() + 60
            while not Path(out, "intervals/_spark_metadata/1").exists():
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.1)
            append_feed_file(feed, make_on_time_deliveries([make_hit(ts=at(hours=4))]))
        finally:
            feed.close()
        assert future.result(timeout=60).result.count() == 3


def test_streams_preserve_spark_session_config(spark, feed, out):
    original_conf = spark.conf.getAll
    sessions.cut_visits(feed, out)
    assert spark.conf.getAll == original_conf


def test_sessions_resume_without_per_session_python_udf(feed, out, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    page_numbers = [1, 2, 5, 6, 1]
    page_views = [
        make_hit(ts=at(hours=3 * n), visitor="v", session="s")
        for n in range(len(page_numbers))
    ]
    rows = make_on_time_deliveries(
        [
            page_view | {"page_view_order_number": n}
            for page_view, n in zip(page_views, page_numbers)
        ]
    )
    append_feed_file(feed, rows[:3])
    sessions.watch_page_order(feed, out)
    append_feed_file(feed, rows[3:])
    feed.close()
    anomalies_df = sessions.watch_page_order(feed, out).result
    actual_df = anomalies_df.select("event_index", "previous_number", "anomaly_type")
    assert_same_rows(actual_df, [(2, 2, "skip"), (4, 6, "reset")])
