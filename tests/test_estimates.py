"""Tests for sketch accuracy against exact counts and for the bot classifier on held-out IPs."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hitwatch.jobs.bots import score_bot_behaviour
from hitwatch.operators import behaviour, sketches
from hitwatch.plans import live, traffic
from hitwatch.plans.live_sql import TIMELY
from hitwatch.sources.catalog import site_hits, table_path
from tests.builders import make_hit, hits
from tests.compare import assert_matches_sql, assert_same_rows, connect


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir, sql):
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def crowd(spark):
    """Build events with cardinality far above sketch capacity and IPs near the 0.2% threshold."""
    return spark.range(0, 600_000, 1, 6).selectExpr(
        "TIMESTAMP_NTZ '2024-10-03 12:00:00' AS ts",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just enough'
                WHEN id % 1500 = 5 THEN 'too few' ELSE string(id) END AS ip""",
        "string(id) AS randpas_session_id",
    )


def test_daily_and_weekly_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = fetch_rows(
        data_dir,
        """SELECT day, count(*) FILTER (today), count(DISTINCT ip) FILTER (today),
                  count(DISTINCT randpas_session_id) FILTER (today),
                  count(DISTINCT ip), count(DISTINCT randpas_session_id)
           FROM (SELECT *, ts::DATE = day AS today
                 FROM (SELECT DISTINCT ts::DATE AS day FROM site_hits)
                 JOIN site_hits ON ts::DATE BETWEEN day - 6 AND day)
           GROUP BY day ORDER BY day""",
    )
    rows = traffic.approx_unique_visitors(spark, data_dir).orderBy("date").collect()
    assert [row[:2] for row in rows] == [row[:2] for row in exact_rows]
    for row, exact_row in zip(rows, exact_rows):
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    original, duplicated = (
        sketches.estimate_visitors(sketches.daily_summaries(df)).first()
        for df in (crowd(spark), crowd(spark).union(crowd(spark)).repartition(3))
    )
    assert (
        original.sessions == pytest.approx(600_000, rel=0.05)
        and original.sessions != 600_000
    )
    assert original[2:] == duplicated[2:]
    assert len(sketches.daily_summaries(crowd(spark)).first().sessions) < 300_000


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    heavy_hitters = {
        (r.date, r.ip): r for r in traffic.approx_heavy_ips(spark, data_dir).collect()
    }
    exact_sql = """SELECT ts::DATE AS day, ip, count(*), sum(count(*)) OVER (PARTITION BY day)
               FROM site_hits WHERE ts NOTNULL AND ip NOTNULL GROUP BY 1, 2"""
    for date, ip, count, total in fetch_rows(data_dir, exact_sql):
        if row := heavy_hitters.pop((date, ip), None):
            assert count >= total / 1000 and abs(row.requests - count) <= total / 1000
            assert row.day_requests == total
        else:
            assert count < total / 500
    assert not heavy_hitters


def test_heavy_hitters_on_high_cardinality_data(spark):
    requests_by_ip = {
        row.ip: row.requests
        for row in sketches.approx_heavy_hitters(crowd(spark)).collect()
    }
    assert requests_by_ip == pytest.approx(
        {"hot": 200_000, "just enough": 1200}, abs=600
    )


def test_request_quantile_rank_error_is_within_one_permille(spark, data_dir):
    exact_sql = """SELECT tagged, list(n ORDER BY n)
               FROM (SELECT bool_or(coalesce(ua_is_bot, 0) > 0) AS tagged, count(*) AS n
                     FROM site_hits WHERE ip NOTNULL GROUP BY ip) GROUP BY tagged"""
    counts_by_tag = dict(fetch_rows(data_dir, exact_sql))
    rows = traffic.approx_ip_request_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (tagged, permille)
        for tagged in sorted(counts_by_tag)
        for permille in (500, 900, 950, 990, 999)
    ]
    for tagged, permille, ip_count, requests in rows:
        counts = counts_by_tag[tagged]
        assert ip_count == len(counts) and requests in counts
        assert 1000 * bisect_right(counts, requests) >= (permille - 1) * ip_count
        assert 1000 * bisect_left(counts, requests) <= (permille + 1) * ip_count


def test_streaming_interval_features_are_exact_except_unique_ips(spark, data_dir):
    features_df = live.stream_interval_features(spark, data_dir).orderBy(
        "time_interval"
    )
    exact_sql = f"""
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS time_interval, count(ip) AS requests,
               count(DISTINCT ip) AS unique_ips,
               count(*) FILTER (ua_is_bot > 0) / count(*) AS bot_ratio,
               count(*) FILTER (ua_is_bot > 0) AS bot_count, count(*) - bot_count AS human_count
        FROM {TIMELY} GROUP BY 1 ORDER BY 1"""
    counts_sql = f"SELECT * EXCLUDE unique_ips FROM ({exact_sql})"
    assert_matches_sql(features_df.drop("unique_ips"), counts_sql, data_dir)
    exact_unique_ips = [row[2] for row in fetch_rows(data_dir, exact_sql)]
    assert [row.unique_ips for row in features_df.collect()] == pytest.approx(
        exact_unique_ips, rel=0.05, abs=2
    )


def test_held_out_bots_rank_above_humans(spark, sample_dir):
    run = score_bot_behaviour(spark, table_path(sample_dir, "site_hits"))
    labels_sql = """SELECT ip, count(*) AS requests, 2 * count(*) FILTER (ua_is_bot > 0) > count(*)
                       AS is_tagged FROM site_hits WHERE ip NOTNULL GROUP BY ip"""
    assert_matches_sql(run.result.drop("bot_score"), labels_sql, sample_dir)
    rows = run.result.collect()
    assert all(0 <= row.bot_score <= 1 for row in rows)
    bot_scores, human_scores = (
        [r.bot_score for r in rows if r.is_tagged == label] for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert run.reports["held_out"][0]["area_under_roc"] == pytest.approx(roc_auc)


def test_bot_scores_ignore_row_order_and_user_agent_columns(spark, sample_dir):
    events_df = site_hits(spark, sample_dir)
    no_ua_df = events_df.drop(
        "ua_header", "ua_is_pc", "ua_is_mobile", "ua_is_tablet"
    ).repartition(5)
    assert_same_rows(
        behaviour.score_bot_likeness(no_ua_df), behaviour.score_bot_likeness(events_df)
    )


def test_ip_label_does_not_leak_into_own_score(spark, odd_dir):
    events_df = site_hits(spark, odd_dir)
    retagged_df = events_df.withColumn(
        "ua_is_bot", expr("if(ip = 'hot', 1, ua_is_bot)")
    )
    before, after = (
        behaviour.score_bot_likeness(df).where("ip = 'hot'").first()
        for df in (events_df, retagged_df)
    )
    assert (before.is_tagged, after.is_tagged) == (False, True)
    assert before.bot_score == after.bot_score


@pytest.mark.parametrize("tags", [[0], [1], [0] * 9, [1] * 9, [0, 1], [0] * 8 + [1]])
def test_returns_valid_scores_with_insufficient_labels(spark, tags):
    rows = [
        make_hit(ip=str(n), ts=None, event=None, ua_is_bot=tag)
        for n, tag in enumerate(tags)
    ]
    scores = [
        row.bot_score
        for row in behaviour.score_bot_likeness(hits(spark, rows)).collect()
    ]
    assert len(scores) == len(tags) and all(0 <= score <= 1 for score in scores)
