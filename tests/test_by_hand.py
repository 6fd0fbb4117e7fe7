"""Check hand-computed results on small synthetic inputs, as a reference query could share a bug."""

from datetime import date

import pytest

from hitwatch.plans.registry import QUERIES
from tests.builders import at, make_hit, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def views(hits_per_minute: dict[int, int], **overrides) -> list[dict]:
    return [
        make_hit(ts=at(minutes=m), **overrides)
        for m, count in hits_per_minute.items()
        for _ in range(count)
    ]


def show(
    line_no: int,
    start_minute: int,
    duration_minutes: int | None,
    event_type: str = "match",
) -> dict:
    timing = {
        "start_ts": at(minutes=start_minute),
        "dur": duration_minutes and 60 * duration_minutes,
    }
    return {"line_no": line_no, "event_type": event_type, **timing}


def test_traffic_drops(result):
    rows = views({0: 4, 1: 3, 5: 1, 6: 5, 60: 2, 120: 6})
    shows = [
        show(1, 0, 4),
        show(2, 0, 5),
        show(3, 0, 3),
        show(4, 5, None),
        show(5, 0, 61),
    ]
    actual = result("traffic_drops", site_hits=rows, tv_schedule=shows)
    assert_same_rows(
        actual, [(1, at(minutes=5), 1, 4.0, 2), (60, at(hours=1), 2, 9.5, 3)]
    )


def test_traffic_outages(result):
    rows = (
        views({0: 1, 10: 2, 21: 3})
        + views({1450: 1}, event="scroll")
        + [make_hit(ts=None)]
    )
    assert_same_rows(
        result("traffic_outages", site_hits=rows),
        [
            (at(minutes=11), at(minutes=21), 10, 2, 3),
            (at(minutes=22), at(minutes=1450), 1428, 3, 1),
        ],
    )


def test_programme_type_lift(result):
    shows = [show(1, 0, 1), show(2, 1, 1), show(3, 50, 5, "news")]
    actual = result(
        "programme_type_lift", site_hits=views({0: 4, 1: 8, 3: 3}), tv_schedule=shows
    )
    assert_same_rows(
        actual, [("match", 2, 2, 6.0, 3.0, 2.0), ("news", 1, 0, None, 5.0, None)]
    )


def test_night_repeat_offenders(result):
    rows = views({1440 * day: 101 for day in (0, 2, 3)}) + views(
        {1440: 100, 1440 + 480: 9}
    )
    rows += views({479: 5, 1440: 5}, ua_is_bot=-1)
    actual = result("night_repeat_offenders", site_hits=rows)
    assert_same_rows(actual, [("a", 3, date(2024, 10, 3), date(2024, 10, 6), 2, 308)])


def test_clipped_baseline_outliers(result):
    rows = views({1440 * day: 2 for day in range(11)} | {5: 9, 10: 300})
    actual = result("clipped_baseline_outliers", site_hits=rows).where(
        "removed_in IS NOT NULL"
    )
    assert_same_rows(
        actual, [(at(minutes=10), 300, 1, 2.0, 0.0), (at(minutes=5), 9, 2, 2.0, 0.0)]
    )


def test_peaks_without_bots(result):
    rows = (
        views({0: 101})
        + views({0: 1, 1: 3}, ip="b")
        + views({2: 4}, ip="c", ua_is_bot=1)
    )
    rows += views({2: 1}, ip="d", ua_header="Spider") + views({1: 50}, ip=None)
    assert_same_rows(
        result("peaks_without_bots", site_hits=rows),
        [
            (at(), 102, 1, 0, 101, 1, 2),
            (at(minutes=1), 3, 3, 0, 0, 3, 1),
            (at(minutes=2), 5, 0, 4, 1, 2, 3),
        ],
    )


def test_bot_evidence_overlap(result):
    rows = views({0: 101}) + views({600: 101}, ip="b") + views({600: 102}, ip="c")
    rows += [
        make_hit(ip="d", ua_is_bot=1),
        make_hit(ip="d", ua_header="crawler"),
        make_hit(ip=None, ua_is_bot=1),
    ]
    assert_same_rows(
        result("bot_evidence_overlap", site_hits=rows),
        [
            (False, False, True, True, 1, 101),
            (False, False, True, False, 2, 203),
            (True, True, False, False, 1, 2),
        ],
    )


def test_feed_tolerance_sweep(result):
    timestamps = [at(), at(hours=-1), at(hours=-1, seconds=-1), at(hours=2), None]
    rows = [
        make_hit(ts=ts, delivery_id=n, received_ts=at())
        for n, ts in enumerate(timestamps)
    ]
    actual = result("feed_tolerance_sweep", hit_feed=rows).where(
        "tolerance_seconds = 3600"
    )
    assert_same_rows(actual, [(date(2024, 10, 3), 3600, 5, 1, 1, 0.4)])


def test_hidden_bots_flags_rows_with_null_ip(result):
    rows = [make_hit(ip=None)] * 101 + [
        make_hit(ip=None, ua_header="bot"),
        make_hit(ip=None, ua_is_bot=1),
        make_hit(),
    ]
    actual = result("hidden_bots", site_hits=rows).select(
        "request_count", "is_hidden_bot", "is_bot"
    )
    remaining_rows = [(None, True, True), (None, False, True), (1, False, False)]
    assert_same_rows(actual, [(None, False, False)] * 101 + remaining_rows)


@pytest.mark.parametrize(
    "name, figure, expected",
    [
        ("daily_file_audit", "sum(distinct_events)", 3),
        ("stream_clean_hits", "count(*)", 3),
        ("page_order_job", "max(event_index)", 2),
        ("page_order_shares", "sum(records)", 3),
        ("page_order_by_agent", "sum(transitions)", 2),
        ("page_order_by_arrival", "max(event_index)", 2),
        ("stream_page_order", "max(event_index)", 2),
    ],
)
def test_events_with_colliding_url_hashes_are_not_deduplicated(
    result, name, figure, expected
):
    # These synthetic URLs are crafted to collide in xxHash64 under several seeds.
    urls = [
        "!!!~~~~!xxxxxxxxxxxxxxxxxxxxxxxx!!!!~!~~xxxxxxxxxxxxxxxxxxxxxxxx",
        '5#j^"SK"xxxxxxxxxxxxxxxxxxxxxxxx!!!!81>gxxxxxxxxxxxxxxxxxxxxxxxx',
    ]
    rows = [
        make_hit(visitor="v", session="s", number=n, url=u)
        for n, u in zip((1, 1, 5), [*urls, "/"])
    ]
    feed = [row | {"delivery_id": n, "received_ts": at()} for n, row in enumerate(rows)]
    assert (
        result(name, site_hits=rows, hit_feed=feed).selectExpr(figure).first()[0]
        == expected
    )
