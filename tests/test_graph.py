"""Tests for connected components and seed distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from hitwatch.operators import graph, links
from tests.compare import assert_same_rows
from tests.costs import measured


def brute_force_nearest(edges, seeds):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier, hops = {}, {seed: seed for seed in seeds}, 0
    while frontier:
        visited |= {node: (seed, hops) for node, seed in frontier.items()}
        candidates = [
            (seed, n) for node, seed in frontier.items() for n in neighbours[node]
        ]
        frontier = {
            node: seed
            for seed, node in sorted(candidates, reverse=True)
            if node not in visited
        }
        hops += 1
    return visited


def build_edge_case_graph(chain_length: int):
    """Build a shuffled chain, a star whose hub has the highest ID, a random subgraph and isolated pairs."""
    rng = random.Random(3)
    chain = [f"c{n}" for n in rng.sample(range(chain_length), chain_length)]
    edges = list(zip(chain, chain[1:]))
    edges += [("я hub", f"leaf{n}") for n in range(150)]
    edges += [tuple(f"t{n}" for n in rng.sample(range(90), 2)) for _ in range(110)]
    edges += [(f"p{n}", f"q{n}") for n in range(20)]
    return chain, sorted({tuple(sorted(edge)) for edge in edges})


@pytest.fixture
def small_tasks(as_if_huge, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})


def assert_components(spark, edges, **options):
    labels = graph.connected_components(
        spark.createDataFrame(edges, ["a", "b"]), **options
    )
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(brute_force_nearest(edges, [node]), node)
    assert_same_rows(labels.rows.select("node", "component"), expected.items())


def assert_nearest(spark, edges, seeds, **options):
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "node string")
    nearest_df = graph.nearest_seeds(
        spark.createDataFrame(edges, ["a", "b"]), seeds_df, **options
    )
    expected = brute_force_nearest(edges, seeds)
    assert_same_rows(
        nearest_df, [(node, *nearest) for node, nearest in expected.items()]
    )


def test_connected_components_on_long_chain(spark):
    assert_components(spark, build_edge_case_graph(20_000)[1])


def test_connected_components_converge_quickly_with_small_tasks(
    spark, small_tasks, monkeypatch
):
    iterations = []

    def spy_lookup_join(*args, join=graph.lookup_join, **kwargs):
        iterations.append(1)
        return join(*args, **kwargs)

    monkeypatch.setattr(graph, "lookup_join", spy_lookup_join)
    assert_components(spark, build_edge_case_graph(1000)[1], edges_per_task=40)
    assert 2 <= len(iterations) <= 14


def test_nearest_seeds_on_long_chain_with_midpoint_tie(spark):
    chain, edges = build_edge_case_graph(5001)
    assert_nearest(
        spark, edges, [chain[0], chain[-1], "leaf7", "leaf10", "t1", "t2", "alone"]
    )


def test_nearest_seeds_when_components_exceed_task_edge_limit(spark, small_tasks):
    chain, edges = build_edge_case_graph(51)
    seeds = [chain[0], chain[-1], "leaf7", "leaf10", "t1", "t2", "p3", "alone"]
    assert_nearest(spark, edges, seeds, edges_per_task=40)


def test_nearest_seeds_is_empty_without_seeds(spark):
    assert_nearest(spark, [("a", "b")], [])


def make_paired_addresses(spark):
    """Build 2.5 MB of synthetic IPs in pairs that share a cookie, with one bot per pair."""
    return spark.range(0, 40_000, 1, 2).selectExpr(
        "sha2(string(id), 256) AS ip",
        "sha2(string(id DIV 2), 256) AS randpas_user_agent_id",
        "int(id % 2) AS ua_is_bot",
    )


def test_linked_ip_groups_does_not_collect_ips_to_driver(spark):
    with measured(spark) as metrics:
        groups_df = links.linked_ip_groups(make_paired_addresses(spark))
        assert groups_df.where("group_ips = 2 AND group_tagged = 1").count() == 40_000
    assert 0 < metrics["returned"] < 2**20


def test_distance_to_bots_does_not_collect_ips_to_driver(spark):
    with measured(spark) as metrics:
        distances_df = links.distance_to_bots(make_paired_addresses(spark))
        assert_same_rows(
            distances_df.groupBy("hops").count(), [(0, 20_000), (1, 20_000)]
        )
    assert 0 < metrics["returned"] < 2**20
