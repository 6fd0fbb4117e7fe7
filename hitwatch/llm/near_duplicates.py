"""Cluster near-duplicate documents with HyperMinHash LSH and exact Jaccard verification."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
)

from hitwatch.llm import hyperminhash, linking
from hitwatch.llm.documents import document_key, pack_documents, text_digest
from hitwatch.llm.texts import (
    Shingles,
    Words,
    count_pairs,
    apply_chunked_udf,
    counts_to_offsets,
    sanitize_text,
    make_struct_array,
)
from hitwatch.operators.skew import broadcast_if_small, lookup_join
from hitwatch.sources.workspace import Staged, stage

# Maximum probability that a pair exactly at the threshold shares no band, and the number of
# standard errors its estimate may fall below the threshold before the pair is discarded.
MISS_PROBABILITY = 1e-6
ESTIMATE_TOLERANCE = 6


def compute_lsh_params(similarity: float) -> tuple[int, int]:
    """Return ``(bands, registers per band)`` with the longest bands within ``MISS_PROBABILITY``."""
    for rows in range(8, 0, -1):
        bands = math.ceil(
            math.log(MISS_PROBABILITY) / math.log1p(-min(similarity**rows, 0.999))
        )
        if bands * rows <= hyperminhash.BUCKETS:
            return bands, rows
    raise ValueError(f"a similarity of {similarity} is too low for the sketches")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by its distinct word shingles, after splitting on ASCII whitespace
    and lowercasing A to Z. A text shorter than ``shingle_words`` is a single shingle. Documents
    match if their Jaccard similarity is at least ``min_percent``. ``component_id`` is the lowest id
    in the connected component, and ``kept`` flags the document with that id.

    Null or wordless texts have no shingles and no matches. Duplicate rows get the same result.
    Null ids sort last, and ties between different texts with the same id are broken by text hash.
    """
    return _cluster_documents(docs, shingle_words, min_percent).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    duplicate_keys = stage(
        _cluster_documents(docs, shingle_words, min_percent)
        .groupBy("key", (col("key") == col("first")).alias("kept"))
        .agg(count("*").alias("rows"))
        .where("NOT kept OR rows > 1"),
        repeated=count_if("kept"),
    )
    rows = pack_documents(docs, key=document_key())
    flagged = lookup_join(rows, duplicate_keys, "key", weight="rows", how="left")
    deduplicated = flagged.where("kept IS NULL").select("row")
    if duplicate_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.where("kept").dropDuplicates(["key"]).select("row")
        )
    return deduplicated.select("row.*")


def _cluster_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its component's ``first`` key."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    sketch = partial(
        _compute_sketches, width=width, settings=compute_lsh_params(percent / 100)
    )
    sketch = apply_chunked_udf(
        sketch, "size long, registers binary, buckets array<long>", sanitize_text()
    )
    sketched = docs.select(
        document_key().alias("key"),
        text_digest().alias("digest"),
        sketch.alias("sketch"),
    )
    node_id = monotonically_increasing_id().alias("node")
    sketches = stage(sketched.select(node_id, "key", "digest", "sketch.*")).rows

    # Keep one representative per distinct text, so each exact duplicate costs only a narrow row.
    exact_duplicates = stage(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    rows = lookup_join(
        sketches, exact_duplicates, "digest", weight="copies", how="left"
    )
    rows = rows.withColumn("original", coalesce("original", "node"))
    max_match_size = expr(f"100 * size DIV {percent:d}").alias("reach")
    nodes = rows.where("node = original").select(
        "node", "size", max_match_size, "key", "copies", "buckets"
    )
    candidates = linking.find_candidates(nodes).rows

    keyed_texts = docs.select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    candidate_keys = stage(candidates.select("key", "node", "copies"))
    texts = lookup_join(keyed_texts, candidate_keys, "key", weight="copies").select(
        "node", "text"
    )
    texts = stage(texts.dropDuplicates(["node"])).rows
    sketches = sketches.join(broadcast_if_small(candidate_keys), "node", "left_semi")
    sketches = stage(sketches.select("node", "size", "registers")).rows
    components = linking.link_groups(
        candidates.drop("key", "copies"),
        partial(
            _verify_candidate_pairs,
            sketches=sketches,
            texts=texts,
            width=width,
            percent=percent,
        ),
        refine=partial(
            _build_prefix_filter_buckets, texts=texts, width=width, percent=percent
        ),
    )

    members = (
        rows.select("key", "size", col("original").alias("node"))
        .join(
            broadcast_if_small(components.select("node", "component")), "node", "left"
        )
        .select("key", "size", coalesce("component", "node").alias("component"))
    )
    members = stage(members).rows
    representatives = stage(
        members.groupBy("component")
        .agg(F.min("key").alias("first"), count("*").alias("members"))
        .where("members > 1")
    )
    joined = lookup_join(
        members, representatives, "component", weight="members", how="left"
    )
    return joined.select("key", "size", coalesce("first", "key").alias("first"))


def _verify_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the matching pairs, prefiltering on estimated similarity before joining the texts."""
    threshold = percent / 100
    std_error = math.sqrt(threshold * (1 - threshold) / hyperminhash.BUCKETS)
    estimate = apply_chunked_udf(
        _estimate_similarity, "double", "a_registers", "b_registers", "a_size", "b_size"
    )
    sketched = linking.join_edge_endpoints(pairs, sketches)
    likely_pairs = sketched.where(
        estimate >= threshold - ESTIMATE_TOLERANCE * std_error
    ).select("a", "b")
    verify = partial(_verify_jaccard, width=width, percent=percent)
    is_match = apply_chunked_udf(verify, "boolean", "a_text", "b_text")
    return linking.join_edge_endpoints(likely_pairs, texts).where(is_match)


def _build_prefix_filter_buckets(
    nodes: Staged, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build exact buckets with the prefix and positional filters of Xiao et al., PPJoin (2008).

    With shingles ordered from rare to common, two matching documents share one in their prefixes.
    Their overlap is bounded by the shingles remaining from there, which limits the size of a match.
    """
    hashes = apply_chunked_udf(
        partial(_hash_shingles, width=width), "array<long>", "text"
    )
    node_texts = texts.join(broadcast_if_small(nodes), "node")
    shingle_sets = stage(
        node_texts.select("node", array_distinct(hashes).alias("buckets"))
    ).rows
    frequency_window = Window.partitionBy("node").orderBy(desc("members"), "bucket")
    return (
        linking.explode_shared_buckets(
            shingle_sets.withColumn("size", size("buckets").cast("long"))
        )
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(100 * col("rest") >= percent * col("size"))
        .select("node", "bucket", _max_match_size(percent).alias("reach"))
    )


def _max_match_size(percent: int) -> Column:
    """Return the largest set size that can match a set of ``size`` with an overlap of ``rest``."""
    return expr(f"rest * {100 + percent:d} DIV {percent:d} - size")


def _build_shingles(texts: pa.Array, width: int) -> Shingles:
    return Words.of(pc.ascii_lower(texts)).shingles(width)


def _compute_sketches(
    texts: pa.Array, width: int, settings: tuple[int, int]
) -> pa.Array:
    shingles = _build_shingles(texts, width)
    sizes = np.bincount(
        count_pairs(shingles.rows, shingles.exact_ids())[0], minlength=len(texts)
    )
    registers = hyperminhash.sketch(shingles.hashes(), shingles.rows, len(texts))
    keys = hyperminhash.band_keys(registers[sizes > 0], *settings)
    offsets = counts_to_offsets((sizes > 0) * keys.shape[1]).astype(np.int32)
    return make_struct_array(
        size=sizes,
        registers=pa.array([row.tobytes() for row in registers], pa.binary()),
        buckets=pa.ListArray.from_arrays(offsets, keys.ravel()),
    )


def _hash_shingles(texts: pa.Array, width: int) -> pa.Array:
    shingles = _build_shingles(texts, width)
    hashes = shingles.hashes().view(np.int64)
    return pa.ListArray.from_arrays(shingles.offsets.astype(np.int32), hashes)


def _estimate_similarity(left: pa.Array, right: pa.Array, *sizes: pa.Array) -> pa.Array:
    registers = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(
            -1, hyperminhash.BUCKETS
        )
        for side in (left, right)
    )
    return pa.array(
        hyperminhash.estimate_jaccard(*registers, *(side.to_numpy() for side in sizes))
    )


def _verify_jaccard(
    left: pa.Array, right: pa.Array, width: int, percent: int
) -> pa.Array:
    shingles = _build_shingles(pa.concat_arrays([left, right]), width)
    rows, shingle_ids, _ = count_pairs(shingles.rows, shingles.exact_ids())
    pair_ids, _, doc_counts = count_pairs(rows % len(left), shingle_ids)
    intersection, union = (
        np.bincount(ids, minlength=len(left))
        for ids in (pair_ids[doc_counts == 2], pair_ids)
    )
    return pa.array(100 * intersection >= percent * union)
