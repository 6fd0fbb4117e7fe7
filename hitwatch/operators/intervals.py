"""Traffic features per time interval and detection of anomalous intervals."""

import math
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    hour,
    lag,
    lit,
    median,
    sort_array,
    to_date,
    when,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.functions.clock import MINUTE, bin_start, floor_to, from_micros, to_micros
from hitwatch.operators.forest import CONTAMINATION, ForestModel, IsolationForest
from hitwatch.operators.ranking import top
from hitwatch.operators.sequences import number_in_chunks
from hitwatch.operators.skew import lookup_join
from hitwatch.session import pickle_module_by_value
from hitwatch.sources.workspace import stage

pickle_module_by_value(__name__)

INTERVAL_MINUTES = 5
FOREST_FEATURES = ("requests", "unique_ips")
SUSPECT_COLUMNS = ("ip", "url", "ua_header")


def interval_width(minutes: int) -> str:
    """Format ``minutes``, which must be a positive whole number, as a Spark interval string."""
    if minutes < 1 or minutes != int(minutes):
        raise ValueError(f"the interval must be 1 or more whole minutes, not {minutes}")
    return f"{int(minutes)} minutes"


def _counts_by_interval_and_ip(events: DataFrame, minutes: int) -> DataFrame:
    groups = events.groupBy(
        bin_start("ts", interval_width(minutes)).alias("time_interval"), "ip"
    )
    return groups.agg(F.count("*").alias("rows"), count_if(is_tagged()).alias("bots"))


def _feature_aggregates(unique_ips: Column) -> list[Column]:
    return [
        F.sum(when(col("ip").isNotNull(), col("rows")).otherwise(0)).alias("requests"),
        unique_ips.alias("unique_ips"),
        (F.sum("bots") / F.sum("rows")).alias("bot_ratio"),
        F.sum("bots").alias("bot_count"),
        (F.sum("rows") - F.sum("bots")).alias("human_count"),
    ]


def interval_features(events: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Compute traffic features for each non-empty interval.

    ``requests`` and ``unique_ips`` exclude rows with a null IP; the bot metrics include all rows.
    """
    return (
        _counts_by_interval_and_ip(events, minutes)
        .groupBy("time_interval")
        .agg(*_feature_aggregates(F.count("ip")))
    )


def features_at_widths(events: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Compute :func:`interval_features` for several widths, with no more shuffles than for two.

    An IP is counted as new to an interval when its previous visit precedes the interval start,
    so a single ``lag`` per IP gives exact distinct counts for all widths.
    """
    for minutes in widths_minutes:
        interval_width(minutes)
    common_period = floor_to(col("at"), math.lcm(*widths_minutes) * MINUTE)
    previous_visit = lag("at").over(
        Window.partitionBy("ip", common_period).orderBy("at")
    )
    interval_start = floor_to(col("at"), col("width_minutes").cast("bigint") * MINUTE)
    is_first_visit = col("previous").isNull() | (col("previous") < col("start"))
    features = (
        _counts_by_interval_and_ip(events, math.gcd(*widths_minutes))
        .select("ip", "rows", "bots", to_micros("time_interval").alias("at"))
        .withColumn("previous", previous_visit)
        .withColumn("width_minutes", explode(lit(sorted(set(widths_minutes)))))
        .withColumn("start", interval_start)
        .groupBy("width_minutes", "start")
        .agg(*_feature_aggregates(count_if(col("ip").isNotNull() & is_first_visit)))
    )
    time_interval = from_micros(col("start")).alias("time_interval")
    return features.select("width_minutes", time_interval, *features.columns[2:])


def fit_interval_forest(
    features: DataFrame,
    minutes: int = INTERVAL_MINUTES,
    contamination: float = CONTAMINATION,
) -> tuple[ForestModel, DataFrame]:
    """Fit an isolation forest on request and distinct IP counts to flag both surges and drops.

    Returns the model, with the interval width stored in its context, and the scored intervals.
    """
    model, scored = IsolationForest(FOREST_FEATURES, contamination).fit(
        features, "time_interval"
    )
    return replace(model, context={"interval_minutes": minutes}), scored


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Aggregate anomalous intervals by hour of day; the row with a null ``hour`` is the total."""
    return (
        scored.where("is_anomaly")
        .withColumn("hour", hour("time_interval"))
        .rollup("hour")
        .agg(
            sort_array(collect_list("time_interval")).alias("flagged"),
            F.count("*").alias("anomalies"),
            avg("requests").alias("avg_requests"),
            F.max("requests").alias("max_requests"),
            F.sum("bot_count").alias("bots"),
            F.sum("human_count").alias("humans"),
            avg("bot_ratio").alias("avg_bot_ratio"),
        )
    )


def top_anomalies(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` anomalous intervals with the most requests."""
    anomalies = scored.where("is_anomaly").drop("is_anomaly")
    ranked = top(anomalies, n, by="requests", ties="time_interval")
    return ranked.select(
        "time_interval", "place", *anomalies.drop("time_interval").columns
    )


def group_anomaly_episodes(
    scored: DataFrame, schedule: DataFrame, minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Merge adjacent anomalous intervals into episodes and count the shows that started in each.

    An episode is a ``surge`` if its peak exceeds the median requests per interval, else a ``drop``.
    """
    width_micros = minutes * MINUTE
    show_starts = schedule.groupBy(
        bin_start("start_ts", interval_width(minutes)).alias("time_interval")
    ).agg(F.count("*").alias("shows"))
    anomalies = scored.where("is_anomaly").select("time_interval", "requests")
    start_micros = to_micros("time_interval")
    is_surge = col("peak_requests") > scored.agg(median("requests")).scalar()
    return (
        number_in_chunks(
            anomalies, order=["time_interval"], piece=to_date("time_interval")
        )
        .join(show_starts, "time_interval", "left")
        .groupBy((start_micros - col("position") * width_micros).alias("run"))
        .agg(
            F.min("time_interval").alias("episode_start"),
            from_micros(F.max(start_micros) + width_micros).alias("episode_end"),
            F.count("*").alias("intervals"),
            F.sum("requests").alias("total_requests"),
            F.max("requests").alias("peak_requests"),
            coalesce(F.sum("shows"), lit(0)).alias("shows_started"),
        )
        .select(
            "episode_start",
            "episode_end",
            "intervals",
            "total_requests",
            "peak_requests",
            when(is_surge, "surge").otherwise("drop").alias("direction"),
            "shows_started",
        )
    )


def top_anomaly_contributors(
    events: DataFrame,
    scored: DataFrame,
    minutes: int = INTERVAL_MINUTES,
    columns: Sequence[str] = SUSPECT_COLUMNS,
) -> DataFrame:
    """Return the value with the most excess rows per anomalous interval and column in ``columns``.

    A value's ``expected`` count is based on its share of all rows in normal intervals.
    ``explained_share`` is the excess as a fraction of the interval's rows. It is high for an IP
    during a scraping surge, for a URL during breaking news, and for neither in a site-wide surge.
    """
    with_volume = scored.withColumn("volume", col("bot_count") + col("human_count"))
    anomalies = stage(with_volume.where("is_anomaly").select("time_interval", "volume"))
    baseline_volume = with_volume.where("NOT is_anomaly").agg(F.sum("volume")).scalar()
    binned = events.select(
        bin_start("ts", interval_width(minutes)).alias("time_interval"), *columns
    )

    # All normal intervals form a single baseline group with a null time_interval and volume.
    is_anomaly = col("volume").isNotNull()
    value_window = Window.partitionBy("value", "column_name")
    baseline_rows = F.sum(when(is_anomaly, 0).otherwise(col("observed"))).over(
        value_window
    )
    contributions = (
        lookup_join(binned, anomalies, "time_interval", weight="volume", how="left")
        .withColumn("time_interval", when(is_anomaly, col("time_interval")))
        .unpivot(["time_interval", "volume"], list(columns), "column_name", "value")
        .where(col("value").isNotNull())
        .groupBy("time_interval", "volume", "column_name", "value")
        .agg(F.count("*").alias("observed"))
        .withColumn("calm_rows", baseline_rows)
        .where(is_anomaly)
        .withColumn("expected", col("calm_rows") / baseline_volume * col("volume"))
        .withColumn(
            "explained_share", (col("observed") - col("expected")) / col("volume")
        )
    )
    group_keys = ["time_interval", "column_name"]
    top_contributors = top(
        contributions, 1, by="explained_share", ties="value", per=group_keys
    )
    return top_contributors.select(
        *group_keys, "value", "observed", "expected", "explained_share"
    )


def clip_by_hour_of_day(
    events: DataFrame, minutes: int = INTERVAL_MINUTES, n_sigma: int = 3
) -> DataFrame:
    """Sigma-clip the request counts for each hour of day until no outliers remain.

    ``removed_in`` is the iteration that clipped an interval; the baseline statistics cover the
    remaining intervals. Each hour of day is processed in a single task and has ``60 / minutes``
    counts per day of history, regardless of traffic volume.
    """

    def clip_group(group: pa.Table) -> pa.Table:
        counts = group["requests"].to_pylist()
        removed_in, mean, stddev = _sigma_clip(counts, n_sigma)
        return pa.table(
            {
                "time_interval": group["time_interval"],
                "requests": group["requests"],
                "removed_in": pa.array(map(removed_in.get, counts), pa.int32()),
                "baseline_mean": pa.repeat(mean, len(counts)),
                "baseline_sd": pa.repeat(stddev, len(counts)),
            }
        )

    return (
        events.groupBy(bin_start("ts", interval_width(minutes)).alias("time_interval"))
        .agg(F.count("ip").alias("requests"))
        .groupBy(hour("time_interval"))
        .applyInArrow(
            clip_group,
            "time_interval timestamp_ntz, requests bigint, removed_in int, "
            "baseline_mean double, baseline_sd double",
        )
    )


def _sigma_clip(counts: list[int], n_sigma: int) -> tuple[dict[int, int], float, float]:
    """Sigma-clip using integer arithmetic, so a count exactly on the threshold is always kept."""
    removed_in: dict[int, int] = {}
    iteration = 0
    while True:
        n, total = len(counts), sum(counts)
        scaled_variance = n * sum(count * count for count in counts) - total * total
        outliers = {
            c for c in counts if (n * c - total) ** 2 > n_sigma**2 * scaled_variance
        }
        if not outliers:
            return removed_in, total / n, math.sqrt(scaled_variance) / n
        iteration += 1
        removed_in |= dict.fromkeys(outliers, iteration)
        counts = [count for count in counts if count not in outliers]
