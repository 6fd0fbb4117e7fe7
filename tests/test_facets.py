"""Tests that the generic detector finds several kinds of injected anomalies with no false positives."""

import random

import pytest

from hitwatch.functions.clock import to_micros
from hitwatch.operators import facets
from hitwatch.plans.live import universal_anomaly_search
from tests.builders import at, make_hit, hits, write_tables
from tests.compare import assert_same_rows


def traffic(days: range, anomalies: dict) -> list[dict]:
    """Generate steady traffic. Each anomaly overrides its window's row count and values in half its rows."""
    rng, rows = random.Random(days.start), []
    for start in (
        at(days=day, minutes=minute) for day in days for minute in range(0, 1440, 15)
    ):
        row_count, overrides = anomalies.get(start, (rng.randint(110, 130), {}))
        for n in range(row_count):
            row = make_hit(
                ts=start.replace(minute=start.minute + rng.randrange(15)),
                ip=f"ip{rng.randrange(3000)}",
                event=rng.choice(["page_view", "page_view", "scroll"]),
                node_id=None if rng.random() < 0.03 else rng.randrange(40),
                content_author_ids=[rng.randrange(9)],
            )
            rows.append(row | overrides if n % 2 else row)
    return rows


def test_detects_injected_anomalies_in_history_and_feed(spark, tmp_path):
    history_anomalies = {
        at(hours=3): (120, {"ip": "scraper"}),
        at(days=1, hours=9): (120, {"node_id": None}),
        at(days=1, hours=20): (600, {}),
        at(days=2, hours=12): (8, {}),
    }
    feed_anomalies = {
        at(days=3, hours=5): (120, {"event": "never seen before"}),
        at(days=3, hours=16): (0, {}),
        at(days=3, hours=23, minutes=45): (120, {"content_author_ids": [1, None]}),
    }
    feed = sorted(traffic(range(3, 4), feed_anomalies), key=lambda row: row["ts"])
    data_dir = write_tables(
        tmp_path,
        site_hits=[*traffic(range(3), history_anomalies), make_hit(ts=None)],
        hit_feed=[
            row | {"delivery_id": n, "received_ts": row["ts"]}
            for n, row in enumerate(feed)
        ],
    )
    findings = {
        row[:5]: row for row in universal_anomaly_search(spark, data_dir).collect()
    }
    assert set(findings) == {
        ("site_hits", at(hours=3), "ip", "scraper", "surge"),
        ("site_hits", at(days=1, hours=9), "node_id", None, "surge"),
        ("site_hits", at(days=1, hours=20), facets.VOLUME_FACET, None, "surge"),
        ("site_hits", at(days=2, hours=12), facets.VOLUME_FACET, None, "drop"),
        ("hit_feed", at(days=3, hours=5), "event", "never seen before", "surge"),
        ("hit_feed", at(days=3, hours=16), facets.VOLUME_FACET, None, "drop"),
        (
            "hit_feed",
            at(days=3, hours=23.75),
            "content_author_ids",
            "[1,null]",
            "surge",
        ),
    }
    surge = findings[
        "site_hits", at(days=1, hours=20), facets.VOLUME_FACET, None, "surge"
    ]
    assert (surge.observed, surge.expected) == (600, pytest.approx(120, abs=8))


def test_marks_most_significant_finding_per_window_as_lead(spark, tmp_path):
    anomalies = {
        at(hours=3): (900, {"ip": "scraper", "event": "scroll"}),
        at(hours=9): (900, {}),
    }
    findings_df = facets.search_history(
        hits(spark, traffic(range(2), anomalies)), str(tmp_path)
    )
    assert_same_rows(
        findings_df.select("window_start", "column_name", "is_lead"),
        [
            (at(hours=3), "ip", True),
            (at(hours=3), "event", False),
            (at(hours=3), facets.VOLUME_FACET, False),
            (at(hours=9), facets.VOLUME_FACET, True),
        ],
    )


def test_search_supports_any_schema_with_timestamp_column(spark, tmp_path):
    requests_df = spark.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2024-10-03 00:00:00' + INTERVAL 9 SECONDS * id AS ts",
        "if(id BETWEEN 5000 AND 5099, 5000D, 20D + pmod(hash(id), 9000) / 100D) AS load_millis",
    )
    *secondary, lead = (
        facets.search_history(requests_df, str(tmp_path)).orderBy("is_lead").collect()
    )
    assert lead[:5] == (at(seconds=45_000), "load_millis", "4096.0", "surge", 100)
    assert {(row.window_start, row.observed) for row in secondary} == {
        (lead.window_start, 0)
    }


def make_uniform_windows(spark, num_windows: int, rows_per_window: int):
    """Build equal-sized windows averaging ten rows per IP; ``row`` is the index within a window."""
    return spark.range(num_windows * rows_per_window).selectExpr(
        f"id DIV {rows_per_window} AS number",
        f"id % {rows_per_window} AS row",
        "TIMESTAMP_NTZ '2024-10-03 00:00:00' + INTERVAL 15 MINUTES * number AS ts",
        f"concat(number DIV 2, '-', pmod(hash(id), {rows_per_window // 10})) AS ip",
        "if(pmod(xxhash64(id), 10) = 0, 'share', 'page_view') AS event",
    )


def test_detects_multiple_scrapers_in_same_window(spark, tmp_path):
    scraper_expr = "CASE WHEN row < 200 THEN 'x' WHEN row < 390 THEN 'y' WHEN row < 570 THEN 'z' END"
    ip_expr = f"coalesce(if(number = 9, {scraper_expr}, NULL), ip) AS ip"
    findings_df = facets.search_history(
        make_uniform_windows(spark, 24, 1000).selectExpr("ts", ip_expr), str(tmp_path)
    )
    assert_same_rows(
        findings_df.select("value", "observed"), [("x", 200), ("y", 190), ("z", 180)]
    )


@pytest.mark.parametrize("rows", [5_000, 500_000])
def test_detects_scraper_regardless_of_window_volume(spark, tmp_path, rows):
    ip_expr = "if(number = 3 AND row < 400, 'scraper', ip) AS ip"
    findings_df = facets.search_history(
        make_uniform_windows(spark, 8, rows).selectExpr("ts", ip_expr), str(tmp_path)
    )
    assert_same_rows(
        findings_df.select("window_start", "value"), [(at(minutes=45), "scraper")]
    )


def test_detects_outage_and_missing_value_in_history_and_with_saved_baseline(
    spark, tmp_path
):
    events_df = make_uniform_windows(spark, 192, 1000).where(
        "number NOT BETWEEN 20 AND 27"
    )
    events_df = events_df.where("number != 50 OR event != 'share'").select(
        "ts", "ip", "event"
    )
    expected = [
        (at(minutes=15 * n), facets.VOLUME_FACET, None, "drop", 0)
        for n in range(20, 28)
    ]
    expected.append((at(hours=12.5), "event", "share", "drop", 0))
    findings_df = facets.search_history(events_df, str(tmp_path))
    assert_same_rows([row[:5] for row in findings_df.collect()], expected)

    counts_df = facets.count_facets(events_df, ["ip", "event"], 15)
    after_cutoff = "window_start > TIMESTAMP_NTZ '2024-10-03 06:00:00'"
    (last_window,) = max(
        counts_df.where(f"NOT {after_cutoff}")
        .select(to_micros("window_start"))
        .collect()
    )
    findings_df = facets.Baseline.load(spark, str(tmp_path)).findings(
        counts_df.where(after_cutoff), after=last_window
    )
    assert_same_rows([row[:5] for row in findings_df.collect()], expected)
