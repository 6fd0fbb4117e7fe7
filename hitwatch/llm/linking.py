"""Build connected components of similar nodes from hash buckets, without an all-pairs join.

Each bucket's members are first compared with its hub, the member with the largest total bucket
size. This costs one pair per member and resolves almost all of even a huge near-duplicate cluster.
In buckets that still span several components, only cross-component pairs are then compared. If
there are many, they are processed in growing batches so that early matches prune later comparisons.
No edge that could merge two components is skipped, so the result equals an all-pairs comparison.

A node is a row with a numeric ``node`` id, a ``size``, a ``reach`` (the maximum size of a matching
node), its ``buckets`` and any narrow columns needed to compare pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from hitwatch.llm.texts import GOLDEN_GAMMA, apply_chunked_udf
from hitwatch.operators.graph import EDGES_PER_TASK, connected_components
from hitwatch.operators.skew import broadcast_if_small, lookup_join, shuffle_partitions
from hitwatch.sources.workspace import Staged, stage

# Target members per task when salting a bucket that still spans several components.
MEMBERS_PER_TASK = 128

# Approximate pairs per unresolved bucket entry in the first batch of cross-component pairs.
PAIRS_PER_ENTRY = 32

# Nodes are hashed onto a ring of this size. A pair's batch is chosen by the sum of its two hashes.
_TURN_BITS = 30
_TURN = 2**_TURN_BITS

# For bucket counting: packs (hash ranges) per shuffle partition, and approximate buckets per batch.
_PACKS_PER_TASK = 16
_BUCKETS_AT_ONCE = 2**20

# Size of the bitmap filter for shared buckets: bits per bucket, and maximum total bits.
_SIEVE_BITS_PER_BUCKET = 32
_SIEVE_BITS = 2**26

# Bucket keys are multiplied by GOLDEN_GAMMA to spread them evenly over 64 bits. This inverts that.
_UNSPREAD = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

PairPredicate = Callable[[Column, Column], Column]
BucketFunction = Callable[..., pa.Array] | None


def explode_shared_buckets(
    nodes: DataFrame, derive: BucketFunction = None, *input_cols: str
) -> DataFrame:
    """Return one row per node and shared ``bucket``, with the bucket size in ``members``.

    Most buckets are singletons, so they are counted in packed arrays rather than one row each.
    The ``buckets`` column is optional if ``derive`` computes it from ``input_cols``.
    """
    count_buckets = partial(
        _count_and_partition_buckets,
        derive=derive,
        packs=_PACKS_PER_TASK * shuffle_partitions(nodes),
    )
    shared = stage(
        nodes.select(list(input_cols) if derive else col("buckets").cast("array<long>"))
        .mapInArrow(count_buckets, "pack long, buckets binary, repeats binary")
        .groupBy("pack")
        .applyInArrow(_merge_bucket_counts, "bucket long, members long"),
        buckets=count("*"),
    )
    if derive:
        filtered_buckets = apply_chunked_udf(
            _with_bitmap_filter(derive, shared), "array<long>", *input_cols
        )
        nodes = nodes.withColumn("buckets", filtered_buckets)
    entries = nodes.withColumn("bucket", explode("buckets")).drop("buckets")
    return lookup_join(entries, shared, "bucket", weight="members")


def find_candidates(
    nodes: DataFrame, derive: BucketFunction = None, *input_cols: str
) -> Staged:
    """Return nodes that share buckets, with those ``buckets`` and their total size, ``company``."""
    return stage(
        explode_shared_buckets(nodes, derive, *input_cols)
        .groupBy(*(name for name in nodes.columns if name != "buckets"))
        .agg(collect_list("bucket").alias("buckets"), F.sum("members").alias("company"))
    )


def link_groups(
    candidates: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    *,
    plausible: PairPredicate = lambda a, b: lit(True),
    refine: Callable[[Staged], DataFrame] | None = None,
    hub_only_up_to: int = 2,
) -> Staged:
    """Return the ``component`` of every ``node`` that has at least one match.

    ``plausible`` is a cheap prefilter on two node structs, and ``confirm`` filters ``(a, b)`` pairs
    to true matches. ``refine`` may assign finer buckets to the nodes of unresolved buckets, as
    ``(node, bucket, reach)`` rows, provided that every matching pair still shares a bucket.

    In buckets of at most ``hub_only_up_to`` members, only pairs with the hub are compared. Values
    above 2 can miss edges, so they are for callers that follow up with an exact search.
    """
    member = struct(
        *(name for name in candidates.columns if name not in ("buckets", "company"))
    )
    members = candidates.select(
        explode("buckets").alias("bucket"), "company", member.alias("b")
    )
    is_large_bucket = col("members") > hub_only_up_to
    hubs = stage(
        members.groupBy("bucket").agg(
            max_by("b", struct("company", "b.node")).alias("a"),
            count("*").alias("members"),
        ),
        crowded=count_if(is_large_bucket),
    )
    hub_pairs = lookup_join(members, hubs, "bucket", weight="members").where(
        "a.node != b.node"
    )
    components = compute_components(
        _verify_candidate_pairs(hub_pairs, plausible, confirm)
    )
    if not hubs.metrics["crowded"]:
        return components

    entries = _unsettled(_with_components(hub_pairs.where(is_large_bucket), components))
    if refine and entries.metrics["entries"]:
        entries = _unsettled(_refine_buckets(entries.rows, refine))

    offset = 0
    pair_budget = PAIRS_PER_ENTRY * entries.metrics["entries"]
    while offset < _TURN and entries.metrics["entries"]:
        probes = stage(_build_probes(entries.rows), pairs=F.sum("hosts"))
        if not probes.metrics["pairs"]:
            break
        hash_range = range(
            offset,
            min(
                offset + math.ceil(_TURN * pair_budget / probes.metrics["pairs"]), _TURN
            ),
        )
        links = _verify_candidate_pairs(
            _join_probes_to_members(probes.rows, entries.rows, hash_range),
            plausible,
            confirm,
        )
        offset = hash_range.stop
        pair_budget = 4 * pair_budget
        if links.metrics["links"]:
            known_links = components.rows.select(
                col("node").alias("a"), col("component").alias("b")
            )
            components = connected_components(known_links.union(links.rows))
            if offset < _TURN:
                entries = _unsettled(_with_components(entries.rows, components))
    return components


def compute_components(links: Staged) -> Staged:
    """Compute connected components from staged edges whose count is in the ``links`` metric.

    Edges are coalesced up front, as each extra iteration over scattered edges costs two shuffles.
    """
    return connected_components(
        links.rows.coalesce(links.metrics["links"] // EDGES_PER_TASK + 1)
    )


def join_edge_endpoints(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both ends of each pair, as ``a_<name>`` and ``b_<name>``.

    The hub side is joined last, when rows are wide, so that Spark splits skewed hubs by data size.
    """
    for side in "ba":
        renames = {
            name: side if name == "node" else f"{side}_{name}" for name in nodes.columns
        }
        pairs = pairs.join(nodes.withColumnsRenamed(renames), side)
    return pairs


def _iter_bucket_batches(
    batches: Iterator[pa.RecordBatch], derive: BucketFunction
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buckets = derive(*batch.columns) if derive else batch["buckets"]
        buffer.append(buckets.flatten().to_numpy())
        if sum(map(len, buffer)) >= _BUCKETS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _count_and_partition_buckets(
    batches: Iterator[pa.RecordBatch], derive: BucketFunction, packs: int
) -> Iterator[pa.RecordBatch]:
    """Count a task's buckets and deterministically hash-partition them into packs.

    Each pack holds its distinct ``buckets`` and, in ``repeats``, ``(bucket, count - 1)`` for those
    seen more than once. Both are binary, so Spark copies them in bulk rather than per element.
    """
    boundaries = np.arange(1, packs, dtype=np.uint64) * np.uint64((2**64 - 1) // packs)
    for entries in _iter_bucket_batches(batches, derive):
        buckets, counts = np.unique(
            entries.view(np.uint64) * GOLDEN_GAMMA, return_counts=True
        )
        shared = np.flatnonzero(counts > 1)
        repeats = np.column_stack(
            [buckets[shared], counts[shared].astype(np.uint64) - 1]
        )
        partitions = zip(
            np.split(buckets, buckets.searchsorted(boundaries)),
            np.split(repeats, repeats[:, 0].searchsorted(boundaries)),
        )
        rows = [
            {
                "pack": pack,
                "buckets": pack_buckets.tobytes(),
                "repeats": pack_repeats.tobytes(),
            }
            for pack, (pack_buckets, pack_repeats) in enumerate(partitions)
            if len(pack_buckets)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _merge_bucket_counts(pack: pa.Table) -> pa.Table:
    """Merge one pack's partial counts and return the buckets with more than one member."""
    buckets = np.sort(np.frombuffer(b"".join(pack["buckets"].to_pylist()), np.uint64))
    repeats = np.frombuffer(b"".join(pack["repeats"].to_pylist()), np.uint64)
    duplicates = buckets[1:][buckets[1:] == buckets[:-1]]
    shared, inverse = np.unique(
        np.append(repeats[::2], duplicates), return_inverse=True
    )
    extra_counts = np.bincount(
        inverse, np.append(repeats[1::2], np.ones(len(duplicates)))
    ).astype(np.int64)
    return pa.table(
        {"bucket": (shared * _UNSPREAD).view(np.int64), "members": extra_counts + 1}
    )


def _with_bitmap_filter(derive: BucketFunction, shared: Staged) -> BucketFunction:
    """Wrap ``derive`` to drop most buckets not in ``shared`` before they are exploded into rows.

    The bitmap has a bounded size. As it fills up, it only passes more false positives to the join.
    """
    n_slots = min(_SIEVE_BITS_PER_BUCKET * shared.metrics["buckets"], _SIEVE_BITS) + 1
    nonzero_words = (
        shared.rows.selectExpr(f"int(pmod(bucket, {n_slots})) AS slot")
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_slots // 64 + 1, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def derive_filtered_buckets(*columns: pa.Array) -> pa.Array:
        bucket_lists = derive(*columns)
        buckets = bucket_lists.values.to_numpy()
        slots = buckets % n_slots
        hit_indices = np.flatnonzero(bitmap.take(slots >> 6) >> (slots & 63) & 1 == 1)
        offsets = hit_indices.searchsorted(bucket_lists.offsets.to_numpy()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, buckets[hit_indices])

    return derive_filtered_buckets


def _verify_candidate_pairs(
    candidate_pairs: DataFrame,
    plausible: PairPredicate,
    confirm: Callable[[DataFrame], DataFrame],
) -> Staged:
    a, b = col("a"), col("b")
    sizes_compatible = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    pairs = candidate_pairs.where(sizes_compatible & plausible(a, b)).selectExpr(
        "a.node AS a", "b.node AS b"
    )
    return stage(confirm(pairs.distinct()).select("a", "b"), links=count("*"))


def _with_components(entries: DataFrame, components: Staged) -> DataFrame:
    component_lookup = broadcast_if_small(components.select("node", "component"))
    labelled = entries.select("bucket", "b", "b.node").join(
        component_lookup, "node", "left"
    )
    return labelled.select(
        "bucket", "b", coalesce("component", "node").alias("component")
    )


def _unsettled(entries: DataFrame) -> Staged:
    """Keep entries of multi-component buckets, adding ``main`` (the largest) and ``members``."""
    entries = stage(entries).rows
    unresolved_buckets = stage(
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("main"),
            F.sum("count").alias("members"),
            count("*").alias("components"),
        )
        .where("components > 1")
    )
    joined = lookup_join(entries, unresolved_buckets, "bucket", weight="members")
    return stage(joined, entries=count("*"))


def _refine_buckets(
    entries: DataFrame, refine: Callable[[Staged], DataFrame]
) -> DataFrame:
    """Reassign the nodes in ``entries`` to the finer buckets returned by ``refine``."""
    nodes = stage(entries.select("b.node", "b", "component").distinct())
    refined = refine(nodes.select("node")).join(broadcast_if_small(nodes), "node")
    member = col("b").withField("reach", col("reach"))
    return refined.select("bucket", member.alias("b"), "component")


def _build_probes(entries: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's main component with that bucket's compatible sizes.

    A size outlier in a large bucket therefore costs one row per distinct size, not one per member.
    """
    size_groups = entries.groupBy("bucket", "b.size").agg(
        F.max("b.reach").alias("reach"), count("*").alias("hosts")
    )
    return (
        entries.where("component != main")
        .select(
            "bucket", "members", col("b").alias("a"), col("component").alias("origin")
        )
        .join(size_groups, "bucket")
        .where("size <= a.reach AND a.size <= reach")
    )


def _join_probes_to_members(
    probes: DataFrame, entries: DataFrame, hash_range: range
) -> DataFrame:
    """Return cross-component (probe, member) pairs whose modular hash sum is in ``hash_range``.

    Members are salted by their hash, so a probe is replicated only to the salts this range needs.
    """
    a_hash, b_hash = (pmod(xxhash64(f"{side}.node"), lit(_TURN)) for side in "ab")
    n_salts = least(
        ceil(col("members") / MEMBERS_PER_TASK), lit(shuffle_partitions(entries))
    )

    def compute_salt(node_hash: Column) -> Column:
        return shiftright(node_hash * n_salts, _TURN_BITS)

    first = compute_salt(_TURN + hash_range[0] - a_hash)
    last = compute_salt(_TURN + hash_range[-1] - a_hash)
    probe_salts = explode(sequence(first, least(last, first + n_salts - 1)))
    salted_probes = probes.withColumn("salt", probe_salts).withColumn(
        "salt", col("salt") % n_salts
    )
    salted_members = entries.withColumns(
        {"size": col("b.size"), "salt": compute_salt(b_hash)}
    )
    return (
        salted_probes.join(salted_members, ["bucket", "size", "salt"])
        .where("component = main OR origin < component")
        .where(((a_hash + b_hash) % _TURN).between(hash_range[0], hash_range[-1]))
    )
