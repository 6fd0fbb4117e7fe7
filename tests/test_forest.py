"""Tests for the isolation forest against a reference implementation, and for queries that use it."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from hitwatch.operators.forest import ForestModel, IsolationForest
from hitwatch.plans import bots, intervals, live
from hitwatch.plans.intervals_sql import INTERVAL_FEATURES_SQL
from hitwatch.plans.live_sql import TIMELY
from tests.builders import at, make_hit, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, connect

FIVE_MINUTES = timedelta(minutes=5)


def average_path_length(size: int) -> float:
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def compute_reference_scores(train_points, points, trees=500):
    """Compute anomaly scores with a large reference isolation forest of recursively built trees."""
    train_points, points = np.array(train_points, float), np.array(points, float)
    rng = np.random.default_rng(0)
    sample_size = min(len(train_points), 256)
    path_length_sums = np.zeros(len(points))

    def accumulate_path_lengths(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[indices, feature], threshold)
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)], indices[mask], depth + 1
            )

    for _ in range(trees):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_length_sums / trees / average_path_length(sample_size))


def columns(rows, *names):
    return [[row[name] for name in names] for row in rows]


def assert_flags_top_five_percent(rows):
    scores = [row.score for row in rows]
    assert [row.is_anomaly for row in rows] == list(scores > np.percentile(scores, 95))


@pytest.fixture(scope="module")
def cloud(spark):
    rng = random.Random(4)
    points = [
        (n, round(rng.gauss(500, 20)), round(rng.gauss(100, 5))) for n in range(2000)
    ]
    return spark.createDataFrame(
        [*points, (-1, 5000, 900), (-2, 3, 3)], "key int, x long, y long"
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    return intervals.interval_anomaly_job(spark, data_dir).orderBy("time_interval")


def test_high_and_low_outliers_score_highest(cloud):
    rows = IsolationForest(["x", "y"]).fit(cloud, "key")[1].orderBy("score").collect()
    assert {row.key for row in rows[-2:]} == {-1, -2}
    assert 0 < rows[0].score and rows[-1].score <= 1
    assert_flags_top_five_percent(rows)


def test_fit_depends_on_seed_but_not_row_order_or_partitioning(cloud):
    model, scored_df = IsolationForest(["x", "y"]).fit(cloud, "key")
    shuffled_df = cloud.repartition(5, "y").sortWithinPartitions("x")
    assert_same_rows(IsolationForest(["x", "y"]).fit(shuffled_df, "key")[1], scored_df)
    assert IsolationForest(["x", "y"], seed=1).fit(cloud, "key")[0].trees != model.trees


def test_large_dataset_scores_match_reference(spark):
    df = spark.range(150_000).selectExpr("id", "pow(id / 15000, 3) AS x", "id % 7 AS y")
    rows = IsolationForest(["x", "y"]).fit(df, "id")[1].where("id % 50 = 0").collect()
    points = columns(rows, "x", "y")
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(points, points), abs=0.07
    )


def test_saved_model_round_trips_and_rejects_overwrite(spark, cloud, tmp_path):
    model, scored_df = IsolationForest(["x", "y"], contamination=0.2).fit(cloud, "key")
    model.save(spark, str(tmp_path))
    assert ForestModel.load(spark, str(tmp_path)) == model
    assert_same_rows(ForestModel.load(spark, str(tmp_path)).transform(cloud), scored_df)
    assert 380 <= scored_df.where("is_anomaly").count() <= 401
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


@pytest.mark.parametrize("count", [1, 2, 300])
def test_constant_feature_produces_no_anomalies(spark, count):
    scored_df = IsolationForest(["x"]).fit(
        spark.range(count).selectExpr("id", "7 AS x"), "id"
    )[1]
    assert_same_rows(scored_df.select("score", "is_anomaly"), [(0.5, False)] * count)


def test_interval_scores_match_reference(judged, data_dir):
    features_sql = f"""
        SELECT * EXCLUDE width_minutes FROM ({INTERVAL_FEATURES_SQL}) WHERE width_minutes = 5"""
    assert_matches_sql(judged.drop("score", "is_anomaly"), features_sql, data_dir)
    rows = judged.collect()
    points = columns(rows, "requests", "unique_ips")
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(points, points), abs=0.07
    )
    scored_points = {(*point, row.score) for point, row in zip(points, rows)}
    assert len(scored_points) == len({*map(tuple, points)})
    assert_flags_top_five_percent(rows)


def test_summary_aggregates_anomalous_intervals(spark, judged, data_dir):
    anomalies = judged.where("is_anomaly").collect()
    expected = []
    for hour in {None, *(row.time_interval.hour for row in anomalies)}:
        group = [row for row in anomalies if hour in (None, row.time_interval.hour)]
        starts, requests, bot_counts, human_counts, bot_ratios = zip(
            *columns(
                group,
                "time_interval",
                "requests",
                "bot_count",
                "human_count",
                "bot_ratio",
            )
        )
        metrics = (
            np.mean(requests),
            max(requests),
            sum(bot_counts),
            sum(human_counts),
            np.mean(bot_ratios),
        )
        expected.append((hour, starts, len(group), *metrics))
    assert_same_rows(intervals.interval_anomaly_summary(spark, data_dir), expected)


def test_top_anomalies_are_ranked_by_request_count(spark, judged, data_dir):
    rows = judged.collect()
    cutoff = np.percentile([row.score for row in rows], 95)
    top_anomalies = sorted(
        (row for row in rows if row.is_anomaly), key=lambda row: -row.requests
    )[:5]
    expected = [
        (row[0], rank, *row[1:-1], cutoff) for rank, row in enumerate(top_anomalies, 1)
    ]
    assert_same_rows(intervals.top_interval_anomalies(spark, data_dir), expected)


def test_episodes_group_consecutive_anomalous_intervals(spark, judged, data_dir):
    rows, episodes = judged.collect(), []
    for row in (row for row in rows if row.is_anomaly):
        if (
            not episodes
            or episodes[-1][-1].time_interval + FIVE_MINUTES != row.time_interval
        ):
            episodes.append([])
        episodes[-1].append(row)
    median = np.median([row.requests for row in rows])
    with connect(data_dir) as conn:
        show_starts = conn.sql(
            "SELECT start_ts FROM tv_schedule WHERE start_ts NOTNULL"
        ).fetchall()
    expected = []
    for episode in episodes:
        start, end = episode[0].time_interval, episode[-1].time_interval + FIVE_MINUTES
        requests = [row.requests for row in episode]
        direction = "surge" if max(requests) > median else "drop"
        show_count = sum(start <= show_start < end for (show_start,) in show_starts)
        expected.append(
            (
                start,
                end,
                len(episode),
                sum(requests),
                max(requests),
                direction,
                show_count,
            )
        )
    assert_same_rows(intervals.anomaly_episodes(spark, data_dir), expected)


def test_anomaly_causes_have_largest_excess_over_baseline(spark, judged, data_dir):
    anomalous_intervals = ", ".join(
        f"'{row.time_interval}'" for row in judged.where("is_anomaly").collect()
    )
    expected_sql = f"""
        WITH binned AS (
            SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS time_interval, ip, url, ua_header,
                   time_interval IN ({anomalous_intervals}) AS is_flagged
            FROM site_hits WHERE ts IS NOT NULL),
        melted AS (
            UNPIVOT (SELECT *, count(*) OVER (PARTITION BY time_interval) AS volume FROM binned)
            ON ip, url, ua_header INTO NAME column_name VALUE value),
        usual AS (
            SELECT column_name, value, count(*) FILTER (NOT is_flagged)
                   / (SELECT count(*) FROM binned WHERE NOT is_flagged) AS share
            FROM melted GROUP BY column_name, value)
        SELECT time_interval, column_name, value, count(*) AS observed,
               share * volume AS expected, (observed - expected) / volume AS explained_share
        FROM melted JOIN usual USING (column_name, value) WHERE is_flagged
        GROUP BY time_interval, column_name, value, share, volume
        QUALIFY row_number() OVER (PARTITION BY time_interval, column_name
                                   ORDER BY explained_share DESC, value) = 1"""
    assert (
        assert_matches_sql(
            intervals.anomaly_causes(spark, data_dir), expected_sql, data_dir
        )
        > 0
    )


def test_latest_day_is_scored_by_model_trained_on_earlier_days(spark, data_dir):
    rows = intervals.forest_train_then_score(spark, data_dir).collect()
    latest_date = max(row.time_interval for row in rows).date()
    assert all(row.is_new == (row.time_interval.date() == latest_date) for row in rows)
    train_rows = [row for row in rows if not row.is_new]
    features = "requests", "unique_ips"
    expected = compute_reference_scores(
        columns(train_rows, *features), columns(rows, *features)
    )
    assert [row.score for row in rows] == pytest.approx(expected, abs=0.07)
    (cutoff,) = {row.cutoff for row in rows}
    assert cutoff == pytest.approx(np.percentile([row.score for row in train_rows], 95))
    assert all(row.is_anomaly == (row.score > cutoff) for row in rows)


def test_latest_day_is_excluded_from_training(spark, tmp_path):
    history = [
        make_hit(ts=at(minutes=5 * n), ip=str(k))
        for n in range(40)
        for k in range(1 + n % 7)
    ]
    baseline_df, spike_df = (
        intervals.forest_train_then_score(
            spark,
            write_tables(
                tmp_path / str(n), site_hits=history + [make_hit(ts=at(days=1))] * n
            ),
        ).where("NOT is_new")
        for n in (1, 900)
    )
    assert_same_rows(baseline_df, spike_df)


def test_single_day_input_returns_null_scores(spark, tmp_path):
    scored_df = intervals.forest_train_then_score(
        spark, write_tables(tmp_path, site_hits=[make_hit()])
    )
    assert_same_rows(scored_df, [(at(), 1, 1, True, None, None, None)])


def test_ip_scores_match_reference(spark, data_dir):
    scored_df = bots.ip_isolation_scores(spark, data_dir)
    features_sql = """
        SELECT ip, count(*) AS requests, count(DISTINCT randpas_session_id) AS sessions,
               count(DISTINCT url) AS urls, count(DISTINCT ua_header) AS agents,
               count(*) FILTER (hour(ts) <= 7) AS night_requests
        FROM site_hits WHERE ip IS NOT NULL GROUP BY ip"""
    assert_matches_sql(scored_df.drop("score", "is_anomaly"), features_sql, data_dir)
    rows = scored_df.orderBy("ip").collect()
    points = [row[1:6] for row in rows]
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(points, points), abs=0.1
    )
    assert_flags_top_five_percent(rows)


def test_streaming_intervals_are_scored_by_batch_trained_model(spark, judged, data_dir):
    scored_df = live.stream_interval_scoring(spark, data_dir)
    features_sql = f"""
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS time_interval, count(ip) AS requests,
               count(DISTINCT ip) AS unique_ips FROM {TIMELY} GROUP BY 1"""
    assert_matches_sql(
        scored_df.drop("score", "cutoff", "is_anomaly"), features_sql, data_dir
    )
    rows = scored_df.collect()
    history = judged.collect()
    expected = compute_reference_scores(
        [row[1:3] for row in history], [row[1:3] for row in rows]
    )
    assert [row.score for row in rows] == pytest.approx(expected, abs=0.07)
    (cutoff,) = {row.cutoff for row in rows}
    assert cutoff == pytest.approx(np.percentile([row.score for row in history], 95))
    assert all(row.is_anomaly == (row.score > cutoff) for row in rows)
