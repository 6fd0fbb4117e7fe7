"""Replay archived deliveries as a feed to run streaming jobs on historical data."""

import math
import posixpath
import time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hitwatch.functions.clock import to_micros
from hitwatch.sources import filesystem
from hitwatch.streaming.feed import Feed

ORDER_BY_OPTIONS = ("received_ts", "delivery_id")

# Small row groups preserve read parallelism when a micro-batch has only a few files.
_ROW_GROUP_BYTES = 2 * 2**20


def replay(
    archive: DataFrame, feed_dir: str, order_by: str = "received_ts", batches: int = 2
) -> Feed:
    """Write ``archive`` to a new ``feed_dir`` as a closed feed with files ordered by ``order_by``.

    The feed is read in about ``batches`` micro-batches, or more if they would exceed the default
    ``files_per_batch``. An archive that is already range-partitioned is copied without a shuffle.
    """
    if order_by not in ORDER_BY_OPTIONS:
        raise ValueError(
            f"a feed is ordered by {' or '.join(ORDER_BY_OPTIONS)}, not by {order_by}"
        )
    spark = archive.sparkSession
    num_partitions = archive.rdd.getNumPartitions()
    sort_key = to_micros(order_by) if order_by == "received_ts" else col(order_by)
    min_partitions, files = 2 * batches, []
    if (
        num_partitions >= min_partitions
        and len(_get_ordered_parts(archive, spark_partition_id(), sort_key))
        >= min_partitions
    ):
        files = _copy_if_ordered(archive, feed_dir, sort_key)
    if not files:
        files = _write_sorted(
            archive, feed_dir, order_by, parts=batches * max(num_partitions, 2) - 1
        )

    # The file source processes files by modification time, oldest first.
    base_mtime_ms = int(time.time() - 60) * 1000 - len(files)
    for offset, name in enumerate(files):
        filesystem.set_modified(spark, f"{feed_dir}/{name}", base_mtime_ms + offset)
    feed = Feed(
        spark,
        feed_dir,
        min(math.ceil((len(files) + 1) / batches), Feed.files_per_batch),
    )
    feed.close()
    return feed


def _get_ordered_parts(df: DataFrame, part_id: Column, sort_key: Column) -> list:
    """Return the non-empty partitions or files in key order, or ``[]`` if any ranges overlap."""
    ranges = df.select(part_id.alias("part"), sort_key.alias("at")).groupBy("part")
    ranges = ranges.agg(F.min("at").alias("start"), F.max("at").alias("end")).collect()
    ranges.sort(key=lambda key_range: (key_range.start, key_range.end))
    non_overlapping = all(
        earlier.end <= later.start for earlier, later in pairwise(ranges)
    )
    return [key_range.part for key_range in ranges] if non_overlapping else []


def _copy_if_ordered(archive: DataFrame, feed_dir: str, sort_key: Column) -> list[str]:
    """Publish a copy only if its files are ordered, as Spark may re-split the archive on write."""
    spark = archive.sparkSession
    with filesystem.temporary_folder(
        spark, posixpath.dirname(feed_dir.rstrip("/")) or "."
    ) as tmp_dir:
        staging_dir = f"{tmp_dir}/feed"
        archive.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            staging_dir
        )
        staged_df = spark.read.schema(archive.schema).parquet(
            filesystem.literal(staging_dir)
        )
        if files := _get_ordered_parts(staged_df, col("_metadata.file_name"), sort_key):
            filesystem.publish(spark, staging_dir, feed_dir)
        return files


def _write_sorted(
    archive: DataFrame, feed_dir: str, order_by: str, parts: int
) -> list[str]:
    archive.repartitionByRange(parts, order_by, "delivery_id").write.parquet(feed_dir)
    files = filesystem.glob(
        archive.sparkSession, f"{filesystem.literal(feed_dir)}/part-*"
    )
    return sorted(
        map(filesystem.base_name, files), key=lambda name: int(name.split("-")[1])
    )
