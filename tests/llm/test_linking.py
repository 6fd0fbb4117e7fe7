"""Test that buckets unresolved by their hubs lose no edges and need few comparisons if dense."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from hitwatch.llm import linking


def link_one_bucket(spark, num_nodes: int, match_condition: str) -> tuple[list, int]:
    """Link one bucket and return its ``(node, component)`` rows and the comparison count."""
    members = spark.range(num_nodes).selectExpr("id AS node", "1 AS size", "1 AS reach")
    candidates = linking.find_candidates(members.withColumn("buckets", array(lit(0))))
    pair_counts = []

    def verify_pairs(pairs):
        pair_counts.append(pairs.count())
        return pairs.where(match_condition)

    components = linking.link_groups(candidates.rows, verify_pairs).rows.select(
        "node", "component"
    )
    return sorted(map(tuple, components.collect())), sum(pair_counts)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(linking, "MEMBERS_PER_TASK", 60)


def test_finds_all_sparse_edges_without_repeating_comparisons(spark):
    components, num_comparisons = link_one_bucket(spark, 400, "a DIV 2 = b DIV 2")
    assert components == [(node, node - node % 2) for node in range(400)]
    assert num_comparisons == 400 * 399 // 2


def test_merges_loosely_connected_cluster_without_comparing_all_pairs(spark):
    components, num_comparisons = link_one_bucket(
        spark, 3000, "pmod(hash(least(a, b), greatest(a, b)), 5) = 0"
    )
    assert components == [(node, 0) for node in range(3000)]
    assert num_comparisons < 40 * 3000


@pytest.mark.parametrize("is_sieve_full", [False, True])
def test_prefilter_drops_most_singleton_buckets_and_keeps_all_shared_buckets(
    spark, monkeypatch, is_sieve_full
):
    join_input_counts = []

    def derive_buckets(nodes: pa.Array) -> pa.Array:
        bucket_keys = [
            [-1 - n // 4, *range(50 * n, 50 * n + 50)] for n in nodes.to_pylist()
        ]
        return pa.array(bucket_keys, pa.list_(pa.int64()))

    def spy_lookup_join(entries, *args, lookup_join=linking.lookup_join, **kwargs):
        join_input_counts.append(entries.count())
        return lookup_join(entries, *args, **kwargs)

    monkeypatch.setattr(linking, "lookup_join", spy_lookup_join)
    if is_sieve_full:
        monkeypatch.setattr(linking, "_SIEVE_BITS", 64)
    nodes = spark.range(0, 1000, 1, 7).selectExpr("id AS node")
    shared_buckets = linking.explode_shared_buckets(
        nodes, derive_buckets, "node"
    ).select("node", "bucket", "members")
    assert sorted(map(tuple, shared_buckets.collect())) == [
        (n, -1 - n // 4, 4) for n in range(1000)
    ]
    assert (
        sum(join_input_counts) == 51_000
        if is_sieve_full
        else sum(join_input_counts) < 5000
    )
