"""Skew handling: hot key detection, size-based broadcasts, salted joins and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    to_date,
    unix_date,
    when,
)

from hitwatch.sources.workspace import Staged, stage

# Session config keys and defaults: the maximum size of a staged table to broadcast, and the
# minimum row count at which a key is worth spreading over several tasks.
BROADCAST_BYTES = "spark.hitwatch.broadcastBytes", 16 * 2**20
HOT_KEY_ROWS = "spark.hitwatch.hotKeyRows", 50_000

# A *peer* is a join side about as large as the other. Broadcasting it saves little and sends it
# all through the driver, so its broadcast threshold is divided by this factor.
_PEER_BROADCAST_DIVISOR = 16

# Any key outside the top MAX_HOT_KEYS holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS_PER_KEY = 100


def _get_int_conf(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys larger than an average shuffle partition, or ``None``.

    Hot keys are estimated from a sample of the key columns, so the predicate must only be used to
    route rows and must never affect the result.
    """
    min_rows = _get_int_conf(rows, *HOT_KEY_ROWS)
    fraction = min(_SAMPLED_ROWS_PER_KEY / min_rows, 1.0)
    key = f"xxhash64({', '.join(keys)})"
    counts = (
        rows.selectExpr(f"{key} AS key").sample(fraction, seed=0).rollup("key").count()
    )
    candidates = counts.where(col("count") > min_rows * fraction)
    top_counts = dict(candidates.orderBy(desc("count")).take(MAX_HOT_KEYS))
    threshold = top_counts.pop(None, 0) / shuffle_partitions(rows)
    hot_hashes = [
        f"{key_hash}L" for key_hash, count in top_counts.items() if count > threshold
    ]
    return expr(f"{key} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def deduplicate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows with hot ``keys`` only, adding each row's occurrence count as ``copies``.

    This keeps large groups of duplicates out of a downstream shuffle without grouping all rows.
    """
    single_copy = lit(1).cast("bigint")
    is_hot = hot_key_predicate(rows, keys)
    if is_hot is None:
        return rows.withColumn("copies", single_copy)
    deduplicated = (
        rows.where(is_hot).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    return rows.where(~is_hot).withColumn("copies", single_copy).union(deduplicated)


def is_broadcastable(table: Staged, *, peer: bool = False) -> bool:
    """Return whether a staged table fits the broadcast threshold, which is lower for a ``peer``."""
    max_bytes = _get_int_conf(table.rows, *BROADCAST_BYTES)
    return table.size_bytes <= (
        max_bytes // _PEER_BROADCAST_DIVISOR if peer else max_bytes
    )


def broadcast_if_tiny(table: Staged) -> DataFrame:
    """Hint a staged table for a join of similar-sized sides: broadcast if tiny, else sort-merge."""
    return table.rows.hint(
        "broadcast" if is_broadcastable(table, peer=True) else "merge"
    )


def broadcast_if_small(table: Staged) -> DataFrame:
    """Return a staged table's rows, with a broadcast hint if it fits the broadcast threshold.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(table.rows) if is_broadcastable(table) else table.rows


def lookup_join(
    rows: DataFrame,
    lookup: Staged,
    key: str,
    *,
    weight: str,
    how: str = "inner",
    peer: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, which must have one row per ``key``.

    A small lookup is broadcast to avoid a shuffle. A larger one uses a shuffle join, salting each
    key whose ``weight`` (the lookup column holding the key's row count) is too large for one task.
    Rows with a null join key match nothing and are salted too.
    A ``peer``, a lookup about as large as ``rows``, has a lower broadcast threshold.
    """
    if is_broadcastable(lookup, peer=peer):
        return rows.join(broadcast(lookup.rows), key, how)

    hot_key_rows = _get_int_conf(rows, *HOT_KEY_ROWS)
    hot_salts = least(
        ceil(col(weight) / hot_key_rows), lit(4 * shuffle_partitions(rows))
    )
    hot_keys = broadcast(
        lookup.rows.where(col(weight) > hot_key_rows)
        .orderBy(desc(weight), key)
        .limit(MAX_HOT_KEYS)
        .select(key, hot_salts.cast("int").alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    # Salt by partition ID: it separates even identical rows and is stable across task retries.
    partition_id = spark_partition_id()
    row_salt = when(col(key).isNull(), partition_id).otherwise(partition_id % num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_lookup = add_salt(lookup.rows, all_salts)
    salted_lookup = salted_lookup.hint("merge") if peer else salted_lookup
    joined = add_salt(rows, row_salt).join(salted_lookup, [key, "_salt"], how)
    return joined.drop("_salt")


def repartition_by_date(rows: DataFrame, hash_columns: Sequence[str]) -> DataFrame:
    """Add ``task`` and repartition by it into balanced partitions ordered by the date of ``ts``.

    A date-partitioned write then creates few files, while a large date is still written in
    parallel. Rows with the same date and ``hash_columns`` share a partition. ``repartitionByRange``
    would do the same, but rescans every column to find range boundaries; this scans only ``ts``.
    """
    dated = rows.withColumn("_day", coalesce(unix_date(to_date("ts")), lit(-(2**31))))
    counts = dated.groupBy("_day").agg(F.count("*").alias("_rows"))
    cumulative_counts = counts.withColumn(
        "_end", F.sum("_rows").over(Window.orderBy("_day"))
    )
    day_offsets = stage(cumulative_counts, total=F.sum("_rows"))
    total = day_offsets.metrics["total"] or 1
    num_tasks = min(
        shuffle_partitions(rows), math.ceil(total / _get_int_conf(rows, *HOT_KEY_ROWS))
    )
    position = (
        col("_end") - 1 - floor(col("_rows") * (F.hash(*hash_columns) / 2**32 + 0.5))
    )
    return (
        lookup_join(dated, day_offsets, "_day", weight="_rows")
        .select(*rows.columns, (position / total * num_tasks).cast("int").alias("task"))
        .repartitionById(num_tasks, "task")
    )
