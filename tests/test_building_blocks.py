"""Test the skew-safe operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col

from hitwatch.functions import clock
from hitwatch.functions.identity import fingerprint
from hitwatch.operators import extrema, sequences, spans
from hitwatch.operators.ranking import top
from tests.builders import at
from tests.compare import assert_same_rows


def brute_force_extrema(series, order, compare):
    counts = [count for _, count in series]
    return [
        point
        for i, point in enumerate(series[1:-1], 1)
        if all(
            compare(counts[i], c)
            for c in counts[max(i - order, 0) : i] + counts[i + 1 :][:order]
        )
    ]


@pytest.mark.parametrize("order", [1, 3, 10])
def test_extrema_match_brute_force_with_varying_points_per_day(spark, order):
    rng = random.Random(order)
    points_per_day = [
        0,
        1,
        2,
        order,
        2 * order,
        2 * order + 1,
        4 * order,
        4 * order + 1,
        100,
    ]
    series = [
        (at(days=day, minutes=minute), rng.randrange(40))
        for day in range(60)
        for minute in sorted(rng.sample(range(1440), rng.choice(points_per_day)))
    ]
    points = spark.createDataFrame(series, "ts timestamp_ntz, requests long")
    for find_extrema, compare in (
        (extrema.local_maxima, int.__gt__),
        (extrema.local_minima, int.__lt__),
    ):
        expected = brute_force_extrema(series, order, compare)
        assert expected
        assert_same_rows(
            find_extrema(points, order=order).select("ts", "requests"), expected
        )


@pytest.mark.parametrize(
    "counts, maxima",
    [
        ([9], []),
        ([9, 1, 9], []),
        ([1, 5, 5, 1], []),
        ([1, 5, 1], [5]),
        ([6, 1, 5, 1], []),
    ],
)
def test_local_maxima_exclude_endpoints_and_plateaus(spark, counts, maxima):
    series = [(at(days=n), count) for n, count in enumerate(counts)]
    points = spark.createDataFrame(series, "ts timestamp_ntz, requests long")
    assert [row.requests for row in extrema.local_maxima(points).collect()] == maxima


@pytest.mark.parametrize("long_keys", [None, ["hot"], ["hot", "k1", "k2", "k3"]])
def test_sequence_numbering_is_independent_of_which_keys_are_split(spark, long_keys):
    rng = random.Random(1)
    keys = ["hot", "hot", "k1", "k2"]
    rows = [(rng.choice(keys), n, rng.choice([None, n])) for n in range(400)]
    rows.append(("k3", 2**62, None))
    expected, seen = [], defaultdict(list)
    for key, order, value in rows:
        expected.append(
            (key, order, value, len(seen[key]), seen[key][-1] if seen[key] else None)
        )
        seen[key].append(value)

    df = spark.createDataFrame(
        rows + rows[200::3], "key string, order long, value long"
    )
    number_rows = partial(
        sequences.number_sequences,
        keys=["key"],
        order=["order"],
        is_long=long_keys and col("key").isin(long_keys),
        carry=["value"],
    )
    assert_same_rows(number_rows(df.where("order < 100")), expected[:100])
    assert_same_rows(number_rows(df), expected)


def test_running_sums_include_ties_regardless_of_partition_boundaries(spark):
    rng = random.Random(5)
    keys = rng.choices(["hot", "hot", "k1", "k2"], k=400)
    rows = [(key, rng.randrange(-40, 40), rng.randrange(-3, 9)) for key in keys]
    expected = {
        (key, order, sum(v for k, o, v in rows if k == key and o <= order))
        for key, order, _ in rows
    }
    df = spark.createDataFrame(rows, "key string, order long, value long")
    sums = sequences.distributed_running_sums(
        df, keys=["key"], order="order", values=["value"]
    )
    assert_same_rows(sums.drop("value"), expected)


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_range_join_matches_nested_loop_join_for_any_interval_length(
    spark, keep_unmatched
):
    rng = random.Random(2)
    epoch = datetime(1970, 1, 1)
    lengths = [
        -1,
        0,
        *(w * n + e for w in spans.BIN_WIDTHS[:2] for n in (1, 512) for e in (0, 1)),
    ]
    starts = [
        rng.randrange(-(10**4), 10**4) * clock.HOUR + rng.choice([0, 1])
        for _ in lengths
    ]
    intervals = [(start, start + length) for start, length in zip(starts, lengths)]
    probe_micros = {
        bound + offset for span in intervals for bound in span for offset in (-1, 0, 1)
    }
    expected = []
    for micros in probe_micros:
        matches = [span for span in intervals if span[0] <= micros <= span[1]]
        matches = matches or [(None, None)] * keep_unmatched
        expected += [
            (epoch + timedelta(microseconds=micros), *span) for span in matches
        ]

    timestamps = [(epoch + timedelta(microseconds=micros),) for micros in probe_micros]
    joined = spans.range_join(
        spark.createDataFrame(timestamps, "ts timestamp_ntz"),
        spark.createDataFrame(
            [*intervals, (None, 5), (5, None)], "span_start long, span_end long"
        ),
        keep_unmatched=keep_unmatched,
    )
    assert_same_rows(joined, expected)


def test_fingerprints_distinguish_rows_differing_only_in_nulls(spark):
    arrays = [None, [], [None], [None, None], [0], [0, 0], [0, None], [None, 0]]
    rows = product([None, 0], [None, 0], arrays, arrays, [None, (None, 0), (0, None)])
    schema = "a long, b long, c array<long>, d array<int>, e struct<x: long, y: long>"
    df = spark.createDataFrame(list(rows) * 2, schema)
    fingerprint_counts = df.groupBy(fingerprint(df.schema)).count()
    assert_same_rows(fingerprint_counts.select("count").distinct(), [(2,)])


def test_fingerprints_preserve_microseconds_and_string_boundaries(spark):
    texts = [None, "", "-", "1:a:-", "a", "a:-1:a"]
    rows = list(product(texts, texts, [at(), at(microseconds=1)]))
    df = spark.createDataFrame(rows, "a string, b string, ts timestamp_ntz")
    assert df.select(fingerprint(df.schema)).distinct().count() == len(rows)


def test_ranking_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame(
        [("😀", 1), ("￿", 1), ("a", 1), ("z", 2)], "name string, n int"
    )
    ranked = top(df, 3, by="n", ties="name")
    assert_same_rows(ranked, [("z", 2, 1), ("a", 1, 2), ("￿", 1, 3)])


def test_hour_ranges_may_cross_midnight(spark):
    hours = spark.createDataFrame(
        [(at(hours=h),) for h in range(24)], "ts timestamp_ntz"
    )
    overnight_hours = hours.where(clock.within_hours("ts", 22, 1))
    assert sorted(row.ts.hour for row in overnight_hours.collect()) == [0, 1, 22, 23]
