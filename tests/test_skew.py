"""Test skew handling: a hot key with a third of all rows is distributed across partitions."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from hitwatch.operators import cleaning, pacing, page_order, sequences, skew
from hitwatch.sources.workspace import stage
from tests.builders import at, make_hit, hits
from tests.compare import assert_same_rows
from tests.costs import measured


def make_skewed_rows(spark):
    """Build a DataFrame where a third of the rows share one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(0, 9000, 1, 32).selectExpr(key_expr)


def largest_task_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_large_lookup_join_distributes_hot_and_null_keys(spark, as_if_huge):
    skewed_df = make_skewed_rows(spark)
    counts_df = skewed_df.where("key IS NOT NULL").groupBy("key").count()
    joined_df = skew.lookup_join(
        skewed_df, stage(counts_df), "key", weight="count", how="left"
    )
    keys = [row.key for row in skewed_df.collect()]
    key_counts = Counter(filter(None, keys))
    assert_same_rows(joined_df, [(key, key_counts.get(key)) for key in keys])
    assert largest_task_share(joined_df.where("count IS NULL OR count > 0")) < 0.25


def test_only_hot_keys_are_deduplicated(spark, as_if_huge):
    deduplicated_df = skew.deduplicate_hot_keys(make_skewed_rows(spark), ["key"])
    assert_same_rows(deduplicated_df.where("copies > 1"), [("hot", 3000), (None, 3000)])
    assert deduplicated_df.where("copies = 1").count() == 3000


def test_no_hot_keys_in_uniform_or_small_data(spark):
    assert (
        skew.hot_key_predicate(
            spark.range(2_000_000).selectExpr("id % 5000 AS key"), ["key"]
        )
        is None
    )
    assert skew.hot_key_predicate(make_skewed_rows(spark), ["key"]) is None


@pytest.mark.parametrize(
    "analyse, micros_apart",
    [
        (lambda events: page_order.steps_by_time(page_order.page_events(events)), 0),
        (pacing.burst_rates, 1),
    ],
    ids=["page order", "burst rates"],
)
def test_event_burst_is_partitioned_evenly(
    spark, as_if_huge, monkeypatch, analyse, micros_apart
):
    burst_rows = [
        make_hit(
            ts=at(microseconds=n * micros_apart),
            session="s",
            visitor="v",
            number=1,
            node_id=n,
        )
        for n in range(3000)
    ]
    stage_spy = Mock(wraps=stage)
    monkeypatch.setattr(sequences, "stage", stage_spy)
    analyse(hits(spark, burst_rows))
    assert largest_task_share(stage_spy.call_args.args[0]) < 0.25


def test_partitions_per_date_scale_with_row_count(spark, as_if_huge):
    skewed_df = spark.range(9000).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2024-10-03' + INTERVAL 1 DAY * if(id % 3 = 0, 0, id % 50) AS ts",
    )
    repartitioned_df = skew.repartition_by_date(skewed_df, ["id"])
    assert (
        repartitioned_df.count() == 9000 and largest_task_share(repartitioned_df) < 0.15
    )
    assert (
        repartitioned_df.select("ts", spark_partition_id()).distinct().count() < 50 + 8
    )


def test_small_late_batch_prefilters_duplicate_candidates_without_shuffle(
    spark, request
):
    stored_df = hits(
        spark, [make_hit(ts=at(seconds=n // 2), ip=f"ip{n % 2}") for n in range(2000)]
    )
    late_df = hits(spark, [make_hit(ts=at(seconds=7), ip="ip1", url="/new")])
    candidates_df = cleaning.find_duplicate_candidates(stored_df, late_df)
    assert_same_rows(candidates_df.select("ts", "ip"), [(at(seconds=7), "ip1")])
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
    request.getfixturevalue("as_if_huge")
    assert cleaning.find_duplicate_candidates(stored_df, late_df) is stored_df


def test_unique_events_are_not_shuffled(spark):
    url_expr = "concat_ws('/', transform(sequence(1, 8), n -> sha2(concat(id % 4900, '-', n), 256)))"
    events = spark.range(0, 5000, 1, 4).selectExpr(
        "string(id) AS file_name", f"{url_expr} AS url"
    )
    with measured(spark) as metrics:
        rows = cleaning.distinct_events(events).collect()
    assert len(rows) == len(set(rows)) == 4900
    assert 0 < metrics["shuffled"] < sum(len(row.url) for row in rows) / 5


def test_hash_and_bitmap_collisions_do_not_drop_distinct_events(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "BITMAP_WORDS", 1)
    rows = [
        make_hit(url="x"),
        make_hit(title="x"),
        make_hit(content_author_ids=[]),
        make_hit(),
    ]
    rows += [make_hit(number=n) for n in range(300)]
    deduplicated_df = cleaning.distinct_events(hits(spark, rows + rows[::7]))
    assert Counter(map(str, deduplicated_df.collect())) == Counter(
        map(str, hits(spark, rows).drop("file_name").collect())
    )
