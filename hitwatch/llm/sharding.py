"""Partition a corpus into size-balanced shards with similar metadata using a k-d tree.

Each tree node covers a contiguous range of shard ids and the documents assigned to them. All nodes
at a level are split together, each along its widest dimension at the byte-weighted median. Exact
medians are computed by iterative histogram refinement, which avoids sorting or collecting the
documents. Everything runs in the JVM.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    timestamp_diff,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from hitwatch.llm.documents import pack_documents, text_digest, unpack_documents
from hitwatch.operators.skew import broadcast_if_small, lookup_join, shuffle_partitions
from hitwatch.sources.workspace import Staged, stage

ROW_OVERHEAD_BYTES = 16

# Duplicate texts stay in one shard if their total size is at most this fraction of a shard.
MAX_GROUP_SHARE = 0.05

# A position packs the scaled value into the high bits and a tie-breaking hash into the low bits.
_VALUE_BITS = 18
_GROUP_BITS = 22
_MEMBER_BITS = 22
_TIE_BITS = _GROUP_BITS + _MEMBER_BITS

_HISTOGRAM_BINS = 1024


def estimate_document_bytes() -> Column:
    """Estimate document size as the text's UTF-8 byte length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 2**28,
    shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (row index within the shard), both numbered consecutively from 0.

    Nodes are split until each leaf holds about ``target_bytes``, or there are ``shards`` leaves.
    A node with an odd leaf count is split proportionally. Numeric and temporal values are min-max
    scaled; other values are ordered by hash, which co-locates equal values. Slot order is
    pseudorandom but deterministic. Shard size deviates from the mean by at most about one document
    or unsplit duplicate group, and a shard is empty only if there are too few of these to fill it.

    Duplicate texts share a shard, chosen from the metadata of the row with the lowest id. A group
    larger than both the largest document and ``MAX_GROUP_SHARE`` of a shard is split by id if it
    spans a split point, as is any heavily skewed value. Null, NaN and infinite values sort first,
    and null text is treated as empty. Rows with the same id and text share a shard but get
    distinct slots.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "give at least one dimension, and a positive target or number of shards"
        )
    packed_df = pack_documents(
        docs,
        doc_id=col("doc_id"),
        group=text_digest(),
        size=estimate_document_bytes(),
        values=array(*(_to_numeric(docs, col_name) for col_name in dimensions)),
    )
    values = [col("values")[dim] for dim in range(len(dimensions))]
    metadata = stage(
        packed_df.drop("row"),
        total=coalesce(F.sum("size"), lit(0)),
        largest=coalesce(F.max("size"), lit(0)),
        **{f"low{dim}": F.min(value) for dim, value in enumerate(values)},
        **{f"high{dim}": F.max(value) for dim, value in enumerate(values)},
    )
    shards = shards or max(math.ceil(metadata.metrics["total"] / target_bytes), 1)
    min_id_row = F.min(struct(col("doc_id").isNull(), "doc_id", "values"))
    duplicate_groups = stage(
        metadata.rows.groupBy("group")
        .agg(
            count("*").alias("group_rows"),
            F.sum("size").alias("group_bytes"),
            min_id_row["values"].alias("group_values"),
        )
        .where("group_rows > 1")
    )

    def assign_root_node(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, duplicate_groups, "group", weight="group_rows", how="left"
        )
        return joined_df.withColumns(
            {
                "positions": _positions(len(dimensions), metadata.metrics, shards),
                "draw": xxhash64("doc_id", "group"),
                # Always 0. A literal join key would make Catalyst plan a nested loop join first.
                "shard": (col("size") < 0).cast("int"),
                "leaves": lit(shards),
            }
        )

    points = assign_root_node(metadata.rows).select(
        "positions", "size", "draw", "shard", "leaves"
    )
    splits_by_level = []
    for _ in range((shards - 1).bit_length()):
        points = stage(points).rows
        splits_by_level.append(
            _compute_median_splits(points.where("leaves > 1"), len(dimensions))
        )
        points = _assign_child_nodes(points, splits_by_level[-1])
    sharded_df = _with_slots(
        reduce(_assign_child_nodes, splits_by_level, assign_root_node(packed_df)),
        points,
        shards,
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return unpack_documents(sharded_df, row)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet file per shard, in slot order."""
    partitioned_df = sharded_df.repartitionById(shuffle_partitions(sharded_df), "shard")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _to_numeric(docs: DataFrame, col_name: str) -> Column:
    value = col(col_name)
    data_type = docs.select(col_name).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = timestamp_diff("SECOND", lit("1970-01-01").cast(data_type), value)
    elif not isinstance(data_type, NumericType):
        value = F.hash(value)
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _positions(num_dims: int, metrics: dict, shards: int) -> Column:
    """Return each row's position per dimension. Rows with equal positions always share a shard."""
    max_group_bytes = max(
        metrics["largest"], MAX_GROUP_SHARE * metrics["total"] / shards
    )
    tiebreaker = shiftrightunsigned(xxhash64("group"), 64 - _TIE_BITS)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _MEMBER_BITS)
    tiebreaker = when(
        col("group_bytes") > max_group_bytes, tiebreaker.bitwiseXOR(id_hash)
    ).otherwise(tiebreaker)

    def encode_position(dim: int) -> Column:
        low = metrics[f"low{dim}"] or 0.0
        high = metrics[f"high{dim}"] or 0.0
        value = coalesce("group_values", "values")[dim]
        scaled = coalesce(
            try_divide(value / 2 - low / 2, lit(high / 2 - low / 2)), lit(0)
        )
        return (
            shiftleft((scaled * (2**_VALUE_BITS - 1)).cast("long"), _TIE_BITS)
            + tiebreaker
        )

    return array(*map(encode_position, range(num_dims)))


def _compute_median_splits(points: DataFrame, num_dims: int) -> Staged:
    """Return each node's split ``dimension`` and ``cut``, keyed by the node's first ``shard``.

    ``cut`` is the inclusive upper bound on positions in the left child.
    """

    def compute_bounds(dim: int) -> Column:
        low, high = (agg_func(col("positions")[dim]) for agg_func in (F.min, F.max))
        negated_width = shiftright(low, _TIE_BITS) - shiftright(high, _TIE_BITS)
        fields = lit(dim).alias("dimension"), low.alias("first"), high.alias("last")
        return struct(negated_width.alias("narrowness"), *fields)

    # Invariant: the median is in [low, high], where that range's cumulative bytes reach `goal`.
    left_fraction = expr("leaves DIV 2") / col("leaves")
    search_ranges = stage(
        points.groupBy("shard", "leaves")
        .agg(
            array_min(array(*map(compute_bounds, range(num_dims)))).alias("widest"),
            ceil(F.sum("size") * left_fraction).alias("goal"),
        )
        .selectExpr(
            "shard", "goal", "widest.*", "widest.first AS low", "widest.last AS high"
        )
    )
    bin_index = expr(f"(position - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)")
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("bytes")
    while search_ranges.metrics.get("open", True):
        search_ranges = stage(
            points.join(broadcast_if_small(search_ranges), "shard")
            .withColumn("position", col("positions")[col("dimension")])
            .where("position BETWEEN low AND high")
            .groupBy(
                "shard", "dimension", "first", "last", "goal", bin_index.alias("bin")
            )
            .agg(
                F.sum("size").alias("bytes"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .withColumn("goal", col("goal") - preceding_bytes)
            .where("goal > 0 AND goal <= bytes"),
            open=count_if(col("low") < col("high")),
        )
    nearest_cut = col("low") - (2 * col("goal") < col("bytes")).cast("long")
    clamped_cut = greatest("first", least(nearest_cut, col("last") - 1))
    return search_ranges.select("shard", "dimension", clamped_cut.alias("cut"))


def _assign_child_nodes(points: DataFrame, cuts: Staged) -> DataFrame:
    """Assign each point to its node's left or right child. Points in leaf nodes are unchanged."""
    left_leaves = shiftright("leaves", 1)
    is_right = col("positions")[col("dimension")] > col("cut")
    leaves = (
        when(is_right, col("leaves") - left_leaves)
        .when(~is_right, left_leaves)
        .otherwise(1)
    )
    shard = when(is_right, col("shard") + left_leaves).otherwise(col("shard"))
    joined_df = points.join(broadcast_if_small(cuts), "shard", "left")
    return joined_df.withColumns({"shard": shard, "leaves": leaves}).select(
        *points.columns
    )


def _with_slots(df: DataFrame, points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in ``draw`` order, in blocks so no task processes a whole shard."""
    block_bits = (4 * shuffle_partitions(df) // shards).bit_length()
    block = shiftright("draw", 63 - block_bits).alias("block")
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    block_offsets = stage(
        points.groupBy("shard", block).count().withColumn("start", preceding_rows)
    )
    block_window = Window.partitionBy("shard", "block").orderBy(
        "draw", "doc_id", "group"
    )
    return (
        df.withColumn("block", block)
        .join(broadcast_if_small(block_offsets), ["shard", "block"], "left")
        .withColumn("slot", col("start") + row_number().over(block_window) - 1)
    )
