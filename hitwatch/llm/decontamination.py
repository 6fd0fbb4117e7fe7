"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A 20-word item has a Jaccard similarity of 0.001 with a 20,000-word document that quotes it, so
fixed-length signatures cannot detect it. Instead, both sides are partitioned by size in powers of
two, and the length of each bottom-k MinHash signature depends on its size partition:

- An item keeps its k smallest shingle hashes. k is derived from the partition's maximum size so
  that a document meeting the containment threshold shares at least two of them.
- A document keeps all hashes up to a threshold: the largest signature hash of the item partitions
  that fit within its own. Its signature therefore grows with its length.

Candidate pairs with overlapping signatures are verified by exact shingle matching. Everything runs
in the JVM.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from hitwatch.llm.documents import document_key, pack_documents, unpack_documents
from hitwatch.llm.texts import sanitize_text
from hitwatch.operators.skew import broadcast_if_small
from hitwatch.sources.workspace import Staged, stage

# Require multiple matching hashes so one common phrase cannot make every document a candidate.
MIN_MATCHES = 2

# Signatures of long items stop growing once the false negative probability is at most this value.
MISS_PROBABILITY = 1e-9

_PARTITIONS = range(32)
_LEAK_FIELDS = ("item_id", "containment", "start_word", "end_word")


def signature_length(max_shingles: int, min_percent: int) -> int:
    """Return the bottom-k signature length for an item with at most ``max_shingles`` shingles."""
    guaranteed_length = max_shingles * (100 - min_percent) // 100 + MIN_MATCHES
    match_prob = min_percent / 100
    for length in range(MIN_MATCHES, guaranteed_length):
        miss_prob = sum(
            math.comb(length, hits)
            * match_prob**hits
            * (1 - match_prob) ** (length - hits)
            for hits in range(MIN_MATCHES)
        )
        if miss_prob <= MISS_PROBABILITY:
            return length
    return guaranteed_length


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    min_item_words: int = 3,
) -> DataFrame:
    """Return one row per document and benchmark item with at least ``min_percent`` containment.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are case-insensitive runs of
    letters and digits. ``containment`` is the fraction of the item's distinct shingles found in the
    document, spanning ``start_word`` (zero-based) to ``end_word`` (exclusive). An item shorter than
    a shingle must match in full. ``key`` is the document's ``document_key``.

    Null texts and items with fewer than ``min_item_words`` words never match. Both inputs are
    deduplicated by id and text; different texts with the same or a null id count separately.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    items, widths = _build_item_shingles(
        benchmark, shingle_words, max(min_item_words, 1)
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidates = _find_candidate_pairs(keyed_docs, items.rows, widths, min_percent)

    candidate_docs = keyed_docs.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    return (
        _explode_shingles(candidate_docs.select("key", _tokenize_words()), widths)
        .join(broadcast_if_small(items.select("shingle", "item", "size")), "shingle")
        .join(broadcast_if_small(candidates), ["key", "item"], "left_semi")
        .groupBy("key", "item", "size")
        .agg(
            count_distinct("shingle").alias("shared"),
            F.min("position").alias("start_word"),
            F.max(col("position") + col("width")).alias("end_word"),
        )
        .where(100 * col("shared") >= min_percent * col("size"))
        .withColumns(
            {"item_id": col("item.item_id"), "containment": expr("shared / size")}
        )
        .select("key", "key.doc_id", *_LEAK_FIELDS)
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add a sorted ``leaks`` array from :func:`find_leaks` and a ``contaminated`` flag."""
    leaks = find_leaks(docs, benchmark, **settings).groupBy("key")
    leaks = stage(
        leaks.agg(sort_array(collect_list(struct(*_LEAK_FIELDS))).alias("leaks"))
    )
    empty_leaks = array().cast(leaks.rows.schema["leaks"].dataType)
    row = col("row").withField("leaks", coalesce("leaks", empty_leaks))
    row = row.withField("contaminated", col("leaks").isNotNull())
    joined = pack_documents(docs, key=document_key()).join(
        broadcast_if_small(leaks), "key", "left"
    )
    return unpack_documents(joined, row)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop documents matched by :func:`find_leaks`, leaving the remaining rows unchanged."""
    contaminated_keys = stage(
        find_leaks(docs, benchmark, **settings).select("key").distinct()
    )
    packed_docs = pack_documents(docs, key=document_key())
    return packed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def with_passages(benchmark: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Append each item's passages under the same ``item_id`` to match texts with missing lines.

    A passage is one line plus as many following lines as needed to reach ``min_words`` words.
    Anything shorter is too likely to be a common phrase.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    items = benchmark.select("item_id", "text").distinct()
    version = sha2("text", 256).alias("version")
    item_window = Window.partitionBy("item_id", "version")
    passage_window = item_window.orderBy("start").rangeBetween(0, min_words - 1)
    word_count = F.size("words")
    passages = (
        items.select(
            "item_id",
            version,
            posexplode(split(sanitize_text(), "\n")).alias("n", "text"),
        )
        .select("item_id", "version", "n", _tokenize_words())
        .where(word_count > 0)
        .withColumn(
            "start", F.sum(word_count).over(item_window.orderBy("n")) - word_count
        )
        .withColumn("words", flatten(collect_list("words").over(passage_window)))
        .where(word_count >= min_words)
    )
    return items.union(passages.select("item_id", array_join("words", " ")))


def _build_item_shingles(
    benchmark: DataFrame, width: int, min_words: int
) -> tuple[Staged, list[int]]:
    """Return each item's distinct shingles ranked by hash, and the shingle widths in use."""
    item = struct("item_id", sha2("text", 256).alias("version")).alias("item")
    items = benchmark.select(item, _tokenize_words()).where(
        F.size("words") >= min_words
    )
    items = items.withColumn("own_width", least(F.size("words"), lit(width)))
    item_window = Window.partitionBy("item")
    ranked = stage(
        _explode_shingles(items, range(min(min_words, width), width + 1))
        .where("width = own_width")
        .select("item", "width", "shingle", xxhash64("shingle").alias("hash"))
        .distinct()
        .withColumn("size", F.count("*").over(item_window))
        .withColumn("rank", row_number().over(item_window.orderBy("hash"))),
        widths=collect_set("width"),
    )
    return ranked, sorted(ranked.metrics["widths"]) or [width]


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, widths: Sequence[int], percent: int
) -> Staged:
    """Return the (document ``key``, ``item``) pairs whose signatures share enough hashes."""
    lengths = lit(
        [signature_length(2**partition, percent) for partition in _PARTITIONS]
    )
    index = stage(
        items.withColumn("partition", _size_partition(col("size")))
        .where(col("rank") <= lengths[col("partition")])
        .withColumn("needed", ceil(col("size") * percent / 100))
        .select("partition", "hash", "item", "needed")
    )
    bounds = (
        index.rows.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hash_thresholds = [
        max(
            (
                max_hash
                for _, min_shared, max_hash in bounds
                if min_shared <= 2**partition
            ),
            default=None,
        )
        for partition in _PARTITIONS
    ]
    hash_thresholds = array(
        *(lit(threshold).cast("long") for threshold in hash_thresholds)
    )
    tokenized_docs = docs.select("key", _tokenize_words()).withColumn(
        "room", _size_partition(F.size("words"))
    )
    signatures = (
        _explode_shingles(tokenized_docs, widths)
        .select("key", "room", xxhash64("shingle").alias("hash"))
        .where(col("hash") <= hash_thresholds[col("room")])
    )
    return stage(
        signatures.join(broadcast_if_small(index), "hash")
        .where(col("needed") <= F.pow(lit(2), "room"))
        .groupBy("key", "item", "needed")
        .agg(count_distinct("hash").alias("matches"))
        .where(col("matches") >= least("needed", lit(MIN_MATCHES)))
        .select("key", "item")
    )


def _size_partition(size: Column) -> Column:
    """Return ``ceil(log2(size))``, or 0 if ``size`` is at most 1."""
    return when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _tokenize_words() -> Column:
    return regexp_extract_all(
        lower(sanitize_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of each ``width``, with its ``position``."""
    other_cols = [name for name in df.columns if name != "words"]

    def explode_for_width(width: int) -> DataFrame:
        count = greatest(F.size("words") - (width - 1), lit(0))
        shifted = (
            F.slice("words", shift + 1, count).alias(f"w{shift}")
            for shift in range(width)
        )
        exploded = df.select(
            *other_cols, posexplode(arrays_zip(*shifted)).alias("position", "run")
        )
        shingle = concat_ws(" ", *(col("run")[f"w{shift}"] for shift in range(width)))
        return exploded.withColumns({"width": lit(width), "shingle": shingle}).drop(
            "run"
        )

    return reduce(DataFrame.union, map(explode_for_width, widths))
