"""Connected components and nearest-seed distances of an undirected graph.

Edges are ``(a, b)`` rows of string or integer ids. Neither algorithm needs one Spark job per hop on
a long path. Every iteration is materialized, so losing an executor costs at most one iteration.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from hitwatch.operators.skew import (
    broadcast_if_tiny,
    is_broadcastable,
    lookup_join,
    shuffle_partitions,
)
from hitwatch.session import pickle_module_by_value
from hitwatch.sources.workspace import Staged, stage

pickle_module_by_value(__name__)

# Maximum number of edges a task processes in memory at once.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Staged:
    """Label each ``node`` with its ``component``, the lowest node id connected to it.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically. The small-star step merges all
    edges within a task, so partitions are sized to ``edges_per_task`` once the edge count is known.
    It also runs map-side before the shuffle, so a high-degree node emits one edge per task.
    """
    merge = partial(_merge_into_stars, limit=edges_per_task)
    edges = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    schema, num_partitions = edges.schema, None
    while True:
        # Sort the input so that a retried task produces identical shuffle output.
        premerged = edges.sortWithinPartitions("a", "b").mapInArrow(merge, schema)
        by_child = (
            premerged.repartition(num_partitions, "a")
            if num_partitions
            else premerged.repartition("a")
        )
        merged = by_child.sortWithinPartitions("a").mapInArrow(merge, schema)
        merged = stage(merged, edges=count("*"))
        star_edges = merged.rows
        num_partitions = math.ceil(merged.metrics["edges"] / edges_per_task)
        is_unconverged = (col("component") != col("node")) & (col("degree") > 1)
        nodes = stage(
            _symmetrize_edges(star_edges)
            .groupBy(col("a").alias("node"))
            .agg(F.min(least("a", "b")).alias("component"), count("*").alias("degree")),
            unsettled=count_if(is_unconverged),
        )
        if not nodes.metrics["unsettled"]:
            return nodes
        parents = nodes.select(col("node").alias("b"), "component", "degree")
        edges = lookup_join(star_edges, parents, "b", weight="degree", peer=True)
        edges = edges.select("a", col("component").alias("b"))


def nearest_seeds(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``steps`` for each reachable ``node``.

    ``seeds`` must have distinct ``node`` ids; ties go to the lowest seed id. Each component with at
    most ``edges_per_task`` edges is searched in a single task, regardless of its diameter. Larger
    ones use a join-based BFS, and their unvisited remainder is split into components again.
    """
    frontier = seeds.select("node", col("node").alias("seed"))
    results = [frontier.withColumn("steps", lit(0))]
    depth = 0
    while True:
        small_components, large_components, has_large = _split_by_component_size(
            edges, frontier, edges_per_task
        )
        local_distances = small_components.mapInArrow(
            _local_bfs, "node string, seed string, steps int"
        )
        results.append(local_distances.withColumn("steps", col("steps") + depth))
        if not has_large:
            return reduce(DataFrame.unionByName, results)
        # Splitting takes many shuffles, so double the number of BFS levels between splits.
        edges = stage(large_components).rows
        num_levels = max(depth, 4)
        levels = list(islice(_bfs_levels(edges, frontier), num_levels))
        results += (
            level.withColumn("steps", lit(n))
            for n, level in enumerate(levels, depth + 1)
        )
        if len(levels) < num_levels:
            return reduce(DataFrame.unionByName, results)
        visited = stage(
            reduce(DataFrame.union, [frontier, *levels[:-1]]).select("node")
        )
        for endpoint in "ab":
            edges = edges.join(
                broadcast_if_tiny(visited.select(col("node").alias(endpoint))),
                endpoint,
                "left_anti",
            )
        edges, frontier, depth = (
            stage(edges.select("a", "b")).rows,
            levels[-1],
            depth + num_levels,
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))


def _degrees(edges: DataFrame) -> DataFrame:
    return (
        _symmetrize_edges(edges)
        .groupBy(col("a").alias("node"))
        .agg(count("*").alias("degree"))
    )


def _split_by_component_size(
    edges: DataFrame, frontier: DataFrame, edges_per_task: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Return small-component edges, large-component edges and whether any component is large.

    Small components are partitioned for :func:`_local_bfs`. Components without a frontier node are
    unreachable and are excluded from both outputs.
    """
    labels = connected_components(edges, edges_per_task).select("node", "component")
    degrees_with_seeds = _degrees(edges).join(frontier.hint("merge"), "node", "left")
    nodes = stage(degrees_with_seeds.join(broadcast_if_tiny(labels), "node"))
    is_small = col("edge_ends") <= 2 * edges_per_task
    sizes = stage(
        nodes.rows.groupBy("component")
        .agg(F.sum("degree").alias("edge_ends"), count("seed").alias("seeds"))
        .where(col("seeds") > 0),
        small_ends=F.sum(when(is_small, col("edge_ends"))),
        large=count_if(~is_small),
    )
    src_nodes = nodes.select(col("node").alias("a"), "degree", "seed", "component")
    directed_edges = lookup_join(
        _symmetrize_edges(edges), src_nodes, "a", weight="degree", peer=True
    )
    directed_edges = lookup_join(
        directed_edges, sizes, "component", weight="edge_ends", peer=True
    )
    min_partitions = math.ceil((sizes.metrics["small_ends"] or 0) / edges_per_task)
    num_partitions = max(min_partitions, shuffle_partitions(edges))
    return (
        directed_edges.where(is_small)
        .repartition(num_partitions, "component")
        .select("a", "b", "seed"),
        directed_edges.where(~is_small & (col("a") < col("b"))).select("a", "b"),
        sizes.metrics["large"] > 0,
    )


def _bfs_levels(edges: DataFrame, frontier: DataFrame) -> Iterator[DataFrame]:
    """Yield successive BFS levels beyond ``frontier``, with the ``seed`` of each node.

    Degrees are computed once and stored on the directed edges. Each iteration joins only the current
    level to the edges; its neighbors can only be in that level, in the previous one, or unvisited.
    """
    degrees = stage(_degrees(edges))
    dst_degrees = degrees.select(
        col("node").alias("b"), col("degree").alias("b_degree")
    )
    directed_edges = stage(
        lookup_join(
            _symmetrize_edges(edges), dst_degrees, "b", weight="b_degree", peer=True
        )
    ).rows
    prev_level = level = stage(frontier.join(broadcast_if_tiny(degrees), "node"))
    while True:
        src_nodes = level.select(col("node").alias("a"), "seed", "degree")
        join_hint = (
            "broadcast"
            if all(
                is_broadcastable(staged, peer=True) for staged in (prev_level, level)
            )
            else "merge"
        )
        next_level = (
            lookup_join(directed_edges, src_nodes, "a", weight="degree", peer=True)
            .groupBy(col("b").alias("node"))
            .agg(F.min("seed").alias("seed"), F.max("b_degree").alias("degree"))
            .join(
                prev_level.rows.union(level.rows).hint(join_hint), "node", "left_anti"
            )
        )
        prev_level, level = level, stage(next_level, nodes=count("*"))
        if not level.metrics["nodes"]:
            return
        yield level.rows.select("node", "seed")


def _chunk_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _merge_into_stars(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find per chunk, emitting an edge from each non-root node to its lowest-id root."""
    for edges in _chunk_batches(batches, limit):
        nodes = pc.unique(
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        ).sort()
        a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes.take(leaves), "b": nodes.take(root[leaves])})


def _local_bfs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source BFS over all components in a partition, one level at a time."""
    for directed_edges in _chunk_batches(batches, sys.maxsize):
        nodes, seeds = (
            pc.unique(directed_edges["a"]),
            pc.unique(directed_edges["seed"]).drop_null().sort(),
        )
        a, b = (
            pc.index_in(directed_edges[endpoint], nodes).to_numpy() for endpoint in "ab"
        )
        degrees = np.bincount(a)
        targets = b[np.argsort(a)]
        end_offsets = np.cumsum(degrees)
        nearest_seed = np.empty(len(nodes), np.int64)
        distances = np.zeros(len(nodes), np.int32)
        nearest_seed[a] = (
            pc.index_in(directed_edges["seed"], seeds).fill_null(len(seeds)).to_numpy()
        )
        frontier = np.flatnonzero(nearest_seed < len(seeds))
        depth = 0
        while len(frontier):
            fanout = degrees[frontier]
            neighbors = targets[
                np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
                + np.arange(fanout.sum())
            ]
            is_unvisited = nearest_seed[neighbors] == len(seeds)
            np.minimum.at(
                nearest_seed,
                neighbors[is_unvisited],
                np.repeat(nearest_seed[frontier], fanout)[is_unvisited],
            )
            frontier = np.unique(neighbors[is_unvisited])
            depth = depth + 1
            distances[frontier] = depth
        discovered = np.flatnonzero(distances)
        yield pa.record_batch(
            {
                "node": nodes.take(discovered),
                "seed": seeds.take(nearest_seed[discovered]),
                "steps": distances[discovered],
            }
        )
