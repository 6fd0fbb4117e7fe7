"""Remove exact and near-duplicate lines across a corpus.

Each normalised line gets a 256-bit SimHash, split into 16 blocks, and lines are joined on pairs
of blocks, as in Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). By the
pigeonhole principle, fingerprints with a Hamming distance below 8 match on one of 8 disjoint pairs,
and slightly more distant ones usually do. An edit flips more bits in a short line, so short lines
are joined on 24 or all 120 pairs, which guarantees a match below 12 and 15 bits respectively. Each
pair has 32 bits, so unrelated lines rarely collide.

This clusters very similar lines cheaply at any cluster size, but lines near the threshold differ in
far more bits. The exact join in ``segments`` then finds all remaining edges between the components.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    bit_count,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from hitwatch.llm import linking, segments
from hitwatch.llm.documents import document_key, pack_documents, unpack_documents
from hitwatch.llm.edit_distance import within_edits
from hitwatch.llm.texts import (
    Characters,
    chunks,
    split_normalised_lines,
    apply_chunked_udf,
    mix64,
    counts_to_offsets,
    sanitize_text,
    make_struct_array,
)
from hitwatch.operators.skew import broadcast_if_small, lookup_join
from hitwatch.session import default_settings
from hitwatch.sources.workspace import Staged, stage, build_and_stage

NGRAM_LENGTH = 4

# All pairs of blocks. The first 8 are disjoint, and the first 24 lie within runs of four blocks.
BLOCK_PAIRS = sorted(combinations(range(16), 2), key=lambda pair: pair[0] ^ pair[1])

# Number of block pairs used as join keys, keyed by exclusive upper bound on line length.
BLOCK_PAIR_COUNT_BY_LENGTH = {64: 120, 128: 24, math.inf: 8}

# Lines that share a block pair but differ in more bits than this are treated as random collisions.
MAX_HAMMING_DISTANCE = 64

# In buckets up to this size, lines are only compared with the hub. The exact join finds the
# remaining edges anyway, whereas each extra pass over the buckets costs a dozen shuffles.
_SMALL_BUCKET = 4096

# The fingerprint is stored as four long columns.
_SIMHASH_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
_SIMHASH_BITS = 64 * len(_SIMHASH_COLUMNS)

# Approximate n-grams per batch of lines when counting and sorting, sized to fit the CPU cache.
_NGRAMS_PER_COUNT_BATCH = 2**16
_NGRAMS_PER_SORT_BATCH = 2**11

# Every step is staged, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_lines(docs: DataFrame, *, min_percent: int = 90) -> DataFrame:
    """Keep one occurrence per group of similar lines and remove the others from ``text``.

    Lines are split on line feeds and normalised for comparison: lowercased, with non-alphanumeric
    runs collapsed to one space. Identical lines always match. Other lines match if and only if
    their similarity, ``1 - edit distance / greater length``, is at least ``min_percent``. Each
    connected component keeps its first occurrence by ``doc_id`` and position. ``n_lines`` is the
    original line count, and ``removed_lines`` lists the zero-based indices of removed lines.

    Lines without a letter or digit are always kept. A null text stays null and has no lines. Rows
    with the same id and text count as one document and get the same result; null ids sort last.
    """
    newline_count = octet_length("row.text") - octet_length(
        replace("row.text", lit("\n"))
    )
    n_lines = coalesce(newline_count + 1, lit(0))
    row = (
        _strip_removed_lines()
        .withField("n_lines", n_lines)
        .withField("removed_lines", coalesce("removed", array().cast("array<int>")))
    )
    return unpack_documents(_with_removals(docs, min_percent), row)


def drop_duplicate_lines(docs: DataFrame, *, min_percent: int = 90) -> DataFrame:
    """Like :func:`deduplicate_lines`, but keep the input schema and drop documents it empties.

    If an ``n_chars`` column is present, it is recomputed for documents that had lines removed.
    """
    row = _strip_removed_lines()
    if "n_chars" in docs.columns:
        length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", nvl2("removed", length, col("row.n_chars")))
    has_content = "removed IS NULL OR size(removed) < content_lines"
    return unpack_documents(_with_removals(docs, min_percent).where(has_content), row)


def simhash(lines: Characters) -> np.ndarray:
    """Compute the SimHash fingerprint of each normalised line as four longs.

    Distinct character 4-grams are hashed with a sign into 256 counters, and every counter
    contributes to every bit. Each bit weights the counters by the inverse square of a random rank,
    so a small edit flips fewer bits than with uniform weights, while unrelated lines still differ
    in half their bits. All sums are integers that a float represents exactly.
    """
    counters = np.empty((len(lines.offsets) - 1, _SIMHASH_BITS), np.float32)
    for start, stop in _iter_batch_ranges(lines.offsets, _NGRAMS_PER_COUNT_BATCH):
        offsets = lines.offsets[start : stop + 1]
        keys = _sorted_ngram_keys(
            Characters(lines.codes[offsets[0] : offsets[-1]], offsets - offsets[0])
        )
        signs = 1 - (keys >> 10 & 2).astype(np.int16)
        signs[1:] *= keys[1:] != keys[:-1]
        signed_counts = np.zeros((stop - start, _SIMHASH_BITS), np.int16)
        np.add.at(signed_counts.ravel(), (keys >> 12).astype(np.intp), signs)
        counters[start:stop] = signed_counts.clip(-64, 64)
    return np.packbits(counters @ _VOTE_WEIGHTS > 0, axis=1).view(np.int64)


def _iter_batch_ranges(
    offsets: np.ndarray, batch_chars: int
) -> Iterator[tuple[int, int]]:
    """Return half-open ``(start, stop)`` line ranges of about ``batch_chars`` characters each."""
    starts = offsets.searchsorted(
        np.arange(batch_chars, offsets[-1], batch_chars)
    ).tolist()
    return pairwise(sorted({0, *starts, len(offsets) - 1}))


def _sorted_ngram_keys(lines: Characters) -> np.ndarray:
    """Return sorted n-gram keys: the line index, then a 20-bit hash of the characters' low bytes."""
    lines = Characters(lines.codes.astype(np.uint8), lines.offsets).padded(
        NGRAM_LENGTH // 2
    )
    codes = lines.codes.tobytes() + bytes(NGRAM_LENGTH)
    sizes = np.diff(lines.offsets)
    keys = np.ndarray(len(lines.codes), f"<u{NGRAM_LENGTH}", codes, strides=1).copy()
    keys *= np.uint32(0x85EBCA6B)
    keys ^= keys >> 15
    keys *= np.uint32(0xC2B2AE35)
    keys >>= 12
    keys |= (np.arange(len(sizes), dtype=np.uint32) << 20).repeat(sizes)
    ends = lines.offsets[1:, None] - NGRAM_LENGTH
    keys[ends + np.arange(1, NGRAM_LENGTH)] = keys[
        ends
    ]  # Overwrite n-grams that span two lines.
    for start, stop in _iter_batch_ranges(lines.offsets, _NGRAMS_PER_SORT_BATCH):
        keys[lines.offsets[start] : lines.offsets[stop]].sort()
    return keys


def _build_vote_weights() -> np.ndarray:
    indices = np.arange(_SIMHASH_BITS)
    ranks = 1 + mix64(indices).argsort()[indices[:, None] ^ indices]
    signs = np.where(
        mix64(np.arange(_SIMHASH_BITS**2)).reshape(_SIMHASH_BITS, _SIMHASH_BITS)
        & np.uint64(1),
        1,
        -1,
    )
    return (signs * (_SIMHASH_BITS**2 // ranks**2)).astype(np.float32)


_VOTE_WEIGHTS = _build_vote_weights()


def _with_removals(docs: DataFrame, percent: int) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        removals = build_and_stage(
            docs.sparkSession, _find_lines_to_remove, docs, percent
        )
    return lookup_join(
        pack_documents(docs, key=document_key()),
        removals,
        "key",
        weight="rows",
        how="left",
    )


def _apply_to_lines(text_col: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a text's lines, splitting only once however often they are referenced."""
    return transform(array(split(text_col, "\n")), func)[0]


def _strip_removed_lines() -> Column:
    """Return the ``row`` struct with the ``removed`` lines dropped from its text."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    text = nvl2(
        "removed", _apply_to_lines("row.text", join_remaining_lines), col("row.text")
    )
    return col("row").withField("text", text)


def _find_lines_to_remove(docs: DataFrame, percent: int) -> DataFrame:
    """Return the line indices to remove, content line count and row count per affected ``key``."""
    fields = ", ".join(
        [
            "line string, size int, digest binary",
            *(f"{name} long" for name in _SIMHASH_COLUMNS),
        ]
    )
    fingerprints = apply_chunked_udf(
        _fingerprint_lines, f"array<struct<{fields}>>", sanitize_text()
    )
    occurrences = segments.store(
        docs.select(document_key().alias("key"), fingerprints.alias("lines"))
        .withColumn("content_lines", size(array_remove("lines.size", 0)))
        .select("key", "content_lines", posexplode("lines").alias("number", "line"))
        .where("line.size > 0")
        .select("key", "number", "content_lines", "line.*")
        .withColumn("node", monotonically_increasing_id())
    )
    distinct = _get_distinct_lines(occurrences)
    simhash_components = build_and_stage(
        docs.sparkSession, _cluster_by_simhash, occurrences, distinct, percent
    )
    components = _merge_missed_edges(simhash_components, distinct, percent).select(
        "node", "component"
    )
    duplicate_lines = stage(
        distinct.join(broadcast_if_small(components), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", "copies", coalesce("component", "node").alias("component"))
    )
    members = lookup_join(occurrences, duplicate_lines, "digest", weight="copies")
    members = stage(members.select("component", "key", "number", "content_lines")).rows
    position = struct("key", "number")
    first_occurrences = members.groupBy("component").agg(
        F.min(position).alias("keeper"), F.count("*").alias("n")
    )
    return (
        lookup_join(members, stage(first_occurrences), "component", weight="n")
        .where(position != col("keeper"))
        .groupBy("key", "content_lines")
        .agg(
            sort_array(collect_set("number")).alias("removed"),
            F.count("*").alias("rows"),
        )
        .withColumn("rows", expr("rows DIV size(removed)"))
    )


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its occurrence count in ``copies``."""
    digest_counts = occurrences.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("node").alias("first")
    )
    duplicates = lookup_join(
        occurrences, stage(digest_counts.where("copies > 1")), "digest", weight="copies"
    )
    copy_counts = stage(
        duplicates.selectExpr("node", "if(node = first, copies, 0) AS copies")
    )
    with_counts = occurrences.join(broadcast_if_small(copy_counts), "node", "left")
    return with_counts.fillna({"copies": 1}).where("copies > 0")


def _cluster_by_simhash(
    occurrences: DataFrame, distinct: DataFrame, percent: int
) -> DataFrame:
    """Cluster lines by SimHash bucket, fetching text only for lines that share a bucket."""
    max_match_size = expr(f"100L * size DIV {percent:d}").alias("reach")
    nodes = distinct.select("node", "size", max_match_size, *_SIMHASH_COLUMNS)
    candidates = linking.find_candidates(
        nodes, _compute_lsh_buckets, "size", *_SIMHASH_COLUMNS
    )
    candidate_ids = broadcast_if_small(candidates.select("node"))
    texts = stage(occurrences.select("node", "line").join(candidate_ids, "node"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_match = apply_chunked_udf(
            partial(_verify_edit_distance, percent=percent),
            "boolean",
            "a_line",
            "b_line",
        )
        pairs = linking.join_edge_endpoints(pairs, broadcast_if_small(texts))
        # A chunk's cost is set by its largest edit distance, so batch long lines together.
        return pairs.sortWithinPartitions(octet_length("a_line")).where(is_match)

    components = linking.link_groups(
        candidates.rows,
        verify_pairs,
        plausible=_is_within_hamming_distance,
        hub_only_up_to=_SMALL_BUCKET,
    )
    return components.rows.select("node", "component")


def _merge_missed_edges(
    components: Staged, distinct: DataFrame, percent: int
) -> Staged:
    """Recompute the components of the distinct lines, adding all edges ``components`` missed."""
    labelled = distinct.join(broadcast_if_small(components), "node", "left")
    lines = labelled.select(
        coalesce("component", "node").alias("component"), "size", "line"
    )
    counts_by_size = dict(distinct.groupBy("size").count().collect())
    known_edges = components.rows.select(
        col("node").alias("a"), col("component").alias("b")
    )
    edges = known_edges.union(
        segments.find_component_edges(lines, counts_by_size, percent).rows
    )
    return linking.compute_components(stage(edges, links=F.count("*")))


def _is_within_hamming_distance(a: Column, b: Column) -> Column:
    return (
        sum(bit_count(a[name].bitwiseXOR(b[name])) for name in _SIMHASH_COLUMNS)
        <= MAX_HAMMING_DISTANCE
    )


def _fingerprint_lines(texts: pa.Array) -> pa.Array:
    """Return each text's normalised lines with their length, digest and SimHash fingerprint."""
    line_lists = pc.split_pattern(texts, "\n")
    results = []
    for (lines,) in chunks([line_lists.flatten()]):
        encoded = split_normalised_lines(
            b"\n".join(lines.cast(pa.binary()).to_numpy(zero_copy_only=False))
        )
        normalised = pa.array(encoded, pa.binary()).view(pa.string())
        chars = Characters.narrow(normalised)
        digests = [hashlib.blake2b(line).digest()[:16] for line in encoded]
        results.append(
            make_struct_array(
                line=normalised,
                size=np.diff(chars.offsets).astype(np.int32),
                digest=pa.array(digests, pa.binary()),
                **dict(zip(_SIMHASH_COLUMNS, simhash(chars).T.copy())),
            )
        )
    return pa.ListArray.from_arrays(line_lists.offsets, pa.concat_arrays(results))


def _compute_lsh_buckets(sizes: pa.Array, *parts: pa.Array) -> pa.Array:
    """Return each line's LSH bucket keys, each combining a block pair's index and bits."""
    blocks = np.column_stack(parts).view(np.uint16).astype(np.uint32)
    length_masks = [sizes.to_numpy() < length for length in BLOCK_PAIR_COUNT_BY_LENGTH]
    counts = np.select(length_masks, list(BLOCK_PAIR_COUNT_BY_LENGTH.values()))
    buckets = np.empty(counts.sum(), np.int64)
    for count in BLOCK_PAIR_COUNT_BY_LENGTH.values():
        mask = counts == count
        first, second = (
            blocks[mask].take(indices, axis=1) for indices in zip(*BLOCK_PAIRS[:count])
        )
        buckets[mask.repeat(counts)] = (
            first << 16 | second | np.arange(count) << 32
        ).ravel()
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), buckets)


def _verify_edit_distance(left: pa.Array, right: pa.Array, percent: int) -> pa.Array:
    left = Characters.of(left)
    right = Characters.of(right)
    max_lengths = np.maximum(np.diff(left.offsets), np.diff(right.offsets))
    return pa.array(within_edits(left, right, max_lengths * (100 - percent) // 100))
