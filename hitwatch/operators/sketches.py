"""Approximate traffic metrics from mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.sources.schemas import SESSION

# A theta sketch of 2^14 hashes takes about 128 KB. It is exact up to that many distinct values and
# has a standard error of 0.8% beyond that.
SKETCH_SIZE_LOG2 = 14

# Pre-merge sketches in batches of this many input partitions, so that no single task has to merge
# all sketches for a high-volume date.
MERGE_FAN_IN = 256

PERMILLES = (500, 900, 950, 990, 999)


def sketch_key(column: str) -> Column:
    """Hash a string column for a distinct-count sketch, which would otherwise skip empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def _group_by_date_and_batch(events: DataFrame) -> GroupedData:
    valid_events = events.where(col("ts").isNotNull())
    batched = valid_events.withColumn(
        "batch", floor(spark_partition_id() / MERGE_FAN_IN)
    )
    return batched.groupBy(to_date("ts").alias("date"), "batch")


def daily_summaries(events: DataFrame) -> DataFrame:
    """Compute the exact row count and theta sketches of IPs and sessions for each date."""
    return (
        _group_by_date_and_batch(events)
        .agg(
            count("*").alias("requests"),
            theta_sketch_agg(sketch_key("ip"), SKETCH_SIZE_LOG2).alias("ips"),
            theta_sketch_agg(sketch_key(SESSION), SKETCH_SIZE_LOG2).alias("sessions"),
        )
        .groupBy("date")
        .agg(
            F.sum("requests").alias("requests"),
            theta_union_agg("ips", SKETCH_SIZE_LOG2).alias("ips"),
            theta_union_agg("sessions", SKETCH_SIZE_LOG2).alias("sessions"),
        )
    )


def estimate_visitors(summaries: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct IPs and sessions per date and trailing week from the summaries alone.

    A date may have several summaries, one per load. A sketch union keeps the smallest hashes, so
    the estimates are unaffected by row order or duplicates.
    """
    is_same_date = col("days_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_SIZE_LOG2))

    return (
        summaries.withColumn("days_later", explode(lit(list(range(trailing_days)))))
        .groupBy(date_add("date", "days_later").alias("date"))
        .agg(
            F.sum(when(is_same_date, col("requests"))).alias("requests"),
            estimate_distinct(when(is_same_date, col("ips"))).alias("unique_ips"),
            estimate_distinct(when(is_same_date, col("sessions"))).alias("sessions"),
            estimate_distinct(col("ips")).alias("week_ips"),
            estimate_distinct(col("sessions")).alias("week_sessions"),
        )
        .where(col("requests").isNotNull())
    )


def approx_heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the IPs with at least ``share`` of each date's rows; none below half that is returned.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows. It
    is sized for an error below ``share / 4``, and results are filtered at ``0.75 * share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be from 0.0001 to 1, not {share}")
    num_candidates = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    return (
        _group_by_date_and_batch(events.where(col("ip").isNotNull()))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(ip, {num_counters})").alias("sketch"),
        )
        .groupBy("date")
        .agg(
            F.sum("rows").alias("day_requests"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .withColumn(
            "frequent", expr(f"approx_top_k_estimate(sketch, {num_candidates})")
        )
        .select("date", inline("frequent").alias("ip", "requests"), "day_requests")
        .where(col("requests") >= 0.75 * share * col("day_requests"))
    )


def request_quantiles(
    events: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of requests per IP, separately for tagged and untagged IPs.

    The rank error is at most 0.1 permille.
    """
    quantiles = percentile_approx("requests", [p / 1000 for p in permilles], 10_000)
    return (
        events.where(col("ip").isNotNull())
        .groupBy("ip")
        .agg(count("*").alias("requests"), bool_or(is_tagged()).alias("is_tagged"))
        .groupBy("is_tagged")
        .agg(
            count("*").alias("addresses"),
            map_from_arrays(lit(list(permilles)), quantiles).alias("quantiles"),
        )
        .select(
            "is_tagged", "addresses", explode("quantiles").alias("permille", "requests")
        )
        .select("is_tagged", "permille", "addresses", "requests")
    )
