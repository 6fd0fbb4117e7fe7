"""Skew-aware ``row_number``, ``lag`` and running sums for sequences that may not fit in one task.

Regular sequences need one shuffle and one window. Long ones (see
:func:`hitwatch.operators.skew.hot_key_predicate`) are range-partitioned into evenly sized chunks,
regardless of how their rows are distributed, and the window runs over each chunk. One offset row
per chunk is then broadcast to combine the results; the number of chunks is at most the number of
shuffle partitions plus hot keys. Rows with a null key are kept, but their results are undefined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    lag,
    lit,
    max_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hitwatch.operators.skew import shuffle_partitions
from hitwatch.sources.workspace import stage

_PIECE = "_piece"


def number_sequences(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    is_long: Column | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based ``position`` and the previous row's ``carry`` columns as ``previous_<name>``.

    Rows are deduplicated on ``keys`` and ``order``.
    """
    regular = _deduplicate_and_number(
        rows if is_long is None else rows.where(~is_long), keys, order, carry
    )
    if is_long is None:
        return regular
    chunks = _range_partition(
        rows.where(is_long).dropDuplicates([*keys, *order]), [*keys, *order]
    )
    chunk_keys = [*keys, _PIECE]
    skewed = stage(_deduplicate_and_number(chunks, chunk_keys, order, carry)).rows
    offsets = broadcast(_chunk_offsets(sequence_ends(skewed, chunk_keys, carry), keys))
    return regular.unionByName(
        _apply_offsets(skewed, chunk_keys, carry, offsets).drop(_PIECE)
    )


def number_in_chunks(
    rows: DataFrame, *, order: Sequence[str], piece: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Number one sequence like :func:`number_sequences`, using natural chunks such as days.

    The chunk key ``piece`` must be non-null and non-decreasing in ``order``.
    """
    numbered = _deduplicate_and_number(
        rows.withColumn(_PIECE, piece), [_PIECE], order, carry
    )
    offsets = _chunk_offsets(sequence_ends(numbered, [_PIECE], carry), keys=[])
    return _apply_offsets(numbered, [_PIECE], carry, offsets).drop(_PIECE)


def sequence_ends(
    numbered: DataFrame, keys: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Return each numbered sequence's ``length`` and its last row's ``carry`` values as ``last``."""
    last = struct(*(max_by(name, "position").alias(name) for name in carry))
    return numbered.groupBy(*keys).agg(
        (F.max("position") + 1).alias("length"), last.alias("last")
    )


def distributed_running_sums(
    rows: DataFrame, *, keys: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Sum ``values`` by ``keys`` and ``order``, and add their running sums as ``<name>_so_far``.

    Every sequence is treated as long; a plain window is cheaper for regular ones.
    """
    sum_cols = {f"{name}_so_far": name for name in values}
    aggregated = rows.groupBy(*keys, order).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    chunk_window = Window.partitionBy(*keys, _PIECE).orderBy(order)
    chunks = stage(
        _range_partition(aggregated, [*keys, order]).withColumns(
            {name: F.sum(value).over(chunk_window) for name, value in sum_cols.items()}
        )
    ).rows
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_PIECE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunks.groupBy(*keys, _PIECE)
        .agg(*(F.sum(value).alias(name) for name, value in sum_cols.items()))
        .select(
            *keys,
            _PIECE,
            *(F.sum(name).over(preceding).alias(f"_{name}") for name in sum_cols),
        )
    )
    return chunks.join(broadcast(offsets), [*keys, _PIECE], "left").select(
        *aggregated.columns,
        *((col(name) + coalesce(f"_{name}", lit(0))).alias(name) for name in sum_cols),
    )


def _range_partition(rows: DataFrame, sort_order: Sequence[str]) -> DataFrame:
    """Add a chunk ID that follows ``sort_order`` and put each chunk in its own partition.

    Spark samples range boundaries at random, so any result derived from the chunks must be staged.
    """
    num_partitions = shuffle_partitions(rows)
    chunks = rows.repartitionByRange(num_partitions, *sort_order).withColumn(
        _PIECE, spark_partition_id()
    )
    return chunks.repartitionById(num_partitions, _PIECE)


def _deduplicate_and_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered = rows.select(
        "*",
        (dense_rank().over(window).cast("bigint") - 1).alias("position"),
        *(lag(name).over(window).alias(f"previous_{name}") for name in carry),
        (rank().over(window) < row_number().over(window)).alias("_is_repeat"),
    )
    return numbered.where(~col("_is_repeat")).drop("_is_repeat")


def _chunk_offsets(chunk_ends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of rows preceding each chunk and the previous chunk's last values."""
    window = Window.partitionBy(*keys).orderBy(_PIECE)
    return chunk_ends.select(
        *keys,
        _PIECE,
        (F.sum("length").over(window) - col("length")).alias("length"),
        lag("last").over(window).alias("last"),
    )


def _apply_offsets(
    numbered: DataFrame, keys: Sequence[str], carry: Sequence[str], offsets: DataFrame
) -> DataFrame:
    """Shift each ``keys`` group's positions and fill its first lag from its ``offsets`` row, if any."""
    position = col("position")
    shifted_cols = {"position": position + coalesce("_before.length", lit(0))}
    for name in carry:
        boundary_lag = when(position == 0, col("_before.last")[name])
        shifted_cols[f"previous_{name}"] = boundary_lag.otherwise(
            col(f"previous_{name}")
        )
    offsets = offsets.select(*keys, struct("length", "last").alias("_before"))
    return (
        numbered.join(offsets, list(keys), "left")
        .withColumns(shifted_cols)
        .drop("_before")
    )
