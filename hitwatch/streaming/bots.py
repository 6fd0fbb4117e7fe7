"""Streaming alerts for heavy-hitter IPs and hidden bots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    spark_partition_id,
    stack,
    struct,
    when,
)

from hitwatch.functions.bots import (
    REQUEST_THRESHOLD,
    has_any_tag,
    has_suspicious_user_agent,
    is_tagged,
)
from hitwatch.jobs.run import JobRun
from hitwatch.operators.bots import drop_null_ips
from hitwatch.operators.skew import lookup_join
from hitwatch.sources.tables import AppendTable
from hitwatch.sources.workspace import Staged, stage
from hitwatch.streaming.feed import EVENT_TIME, Feed, to_wall_clock
from hitwatch.streaming.runner import StreamJob

_ALERT_SCHEMA = "ip string, delivery_id long, received_ts timestamp_ntz, reason string, requests_so_far long"

# Spark applies rank filters before the shuffle only for limits up to this setting's value.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def alert_on_heavy_hitters(
    feed: Feed,
    output_dir: str,
    threshold: int = REQUEST_THRESHOLD,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> JobRun:
    """Upsert an alert for each sliding window, IP and bot status with over ``threshold`` rows.

    The micro-batch that exceeds the threshold inserts the alert, and later ones update its count.
    """
    heavy_hitters = (
        feed.timely(col("ip").isNotNull())
        .groupBy(
            F.window(EVENT_TIME, window, slide), "ip", has_any_tag().alias("is_bot")
        )
        .agg(F.count("*").alias("requests"))
        .where(col("requests") > threshold)
        .select(
            to_wall_clock("window.start").alias("window_start"),
            "ip",
            "is_bot",
            "requests",
        )
    )
    job = StreamJob(feed, output_dir)
    alerts = job.upsert("alerts", heavy_hitters, ["window_start", "ip", "is_bot"])
    job.set_aside_untimely()
    job.run()
    return job.finish(alerts.read())


def alert_on_hidden_bots(
    feed: Feed, output_dir: str, threshold: int = REQUEST_THRESHOLD
) -> JobRun:
    """Write one alert per IP, for the first delivery that identifies it as a hidden bot.

    The ``reason`` is ``agent`` for an untagged row with a suspicious user agent, or ``volume`` once
    the IP has over ``threshold`` rows, at least one of them untagged. Feed files must arrive in
    ``delivery_id`` order.

    Per-IP counts use a streaming aggregation, so they are partially aggregated before the shuffle
    and a micro-batch only touches the state of its own IPs. The aggregation also emits the batch's
    file paths, which are re-read to find the exact delivery that triggered each alert.
    """
    group_keys = stack(lit(2), "ip", lit(None), lit(None), "file").alias("ip", "file")
    totals = (
        _with_bot_signals(feed.deliveries_with_file())
        .select(group_keys, "delivery_id", "is_untagged", "is_giveaway")
        .groupBy("ip", "file")
        .agg(
            F.count("*").alias("requests"),
            F.min(when(col("is_untagged"), col("delivery_id"))).alias("first_untagged"),
            F.min(when(col("is_giveaway"), col("delivery_id"))).alias("first_giveaway"),
        )
        .where(col("file").isNotNull() | _is_flagged(threshold))
    )
    job = StreamJob(feed, output_dir)
    alerts = AppendTable(feed.spark, job.path("alerts"), schema=_ALERT_SCHEMA)

    def write_alerts(updates: DataFrame, batch_id: int) -> None:
        files = [row.file for row in updates.select("file").dropna().collect()]
        deliveries = drop_null_ips(feed.read_again(files)).select(
            "ip", "delivery_id", "received_ts"
        )
        flagged_ips = _newly_flagged_ips(deliveries, updates.drop("file"), threshold)
        flagged_ips = stage(flagged_ips, addresses=F.count("*"))
        if flagged_ips.metrics["addresses"]:
            alerts.add(
                _find_alert_triggers(deliveries, flagged_ips, threshold), batch=batch_id
            )

    job.for_each_batch(alerts, totals, write_alerts, "update")
    job.run()
    return job.finish(alerts.read())


def _with_bot_signals(deliveries: DataFrame) -> DataFrame:
    signals = {
        "is_untagged": ~is_tagged(),
        "is_giveaway": ~is_tagged() & has_suspicious_user_agent(),
    }
    return drop_null_ips(deliveries).withColumns(signals)


def _is_flagged(threshold: int) -> Column:
    is_high_volume = col("first_untagged").isNotNull() & (col("requests") > threshold)
    return col("first_giveaway").isNotNull() | is_high_volume


def _newly_flagged_ips(
    deliveries: DataFrame, flagged_ips: DataFrame, threshold: int
) -> DataFrame:
    """Return the IPs first flagged in this batch, with their batch row count as ``new_rows``.

    ``first_untagged`` is set to null unless it refers to a row in ``deliveries``.
    """
    batch_stats = deliveries.groupBy("ip").agg(
        F.count("*").alias("new_rows"), F.min("delivery_id").alias("first_new")
    )
    had_untagged = col("first_untagged") < col("first_new")
    had_suspicious_agent = col("first_giveaway") < col("first_new")
    was_high_volume = had_untagged & (col("requests") - col("new_rows") > threshold)
    return (
        flagged_ips.join(batch_stats, "ip")
        .where(~coalesce(had_suspicious_agent | was_high_volume, lit(False)))
        .withColumn("first_untagged", when(~had_untagged, col("first_untagged")))
    )


def _first_rows(df: DataFrame, limit: int, *partition_cols: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("delivery_id")
    )
    return df.withColumn("nth", row_number).where(col("nth") <= limit)


def _find_alert_triggers(
    deliveries: DataFrame, flagged_ips: Staged, threshold: int
) -> DataFrame:
    """Find the delivery that triggers the alert for each newly flagged IP.

    The trigger is the IP's first untagged row with a suspicious user agent, its first untagged row,
    or the row that exceeds the threshold. Only the last case requires ranking, and only of the IP's
    first ``threshold + 1`` rows.
    """
    flagged_rows = lookup_join(deliveries, flagged_ips, "ip", weight="new_rows")
    delivery_id = col("delivery_id")
    prior_count = col("requests") - col("new_rows")

    def build_trigger(trigger_id: Column, received_ts: Column, count: Column) -> Column:
        fields = {
            "delivery_id": trigger_id,
            "received_ts": received_ts,
            "requests_so_far": count,
        }
        return when(
            trigger_id.isNotNull(),
            struct(*(v.alias(name) for name, v in fields.items())),
        )

    def aggregate_trigger(id_col: str) -> Column:
        received_ts = F.max(when(delivery_id == col(id_col), col("received_ts")))
        running_count = F.max(prior_count) + count_if(delivery_id <= col(id_col))
        return build_trigger(F.max(id_col), received_ts, running_count).alias(id_col)

    candidates = flagged_rows
    if threshold >= int(deliveries.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_partition_id = flagged_rows.withColumn("task", spark_partition_id())
        candidates = _first_rows(with_partition_id, threshold + 1, "ip", "task")
    threshold_crossings = (
        _first_rows(candidates, threshold + 1, "ip")
        .withColumn(
            "crossing",
            build_trigger(delivery_id, col("received_ts"), prior_count + col("nth")),
        )
        .where(col("crossing.requests_so_far") == threshold + 1)
        .select("ip", "crossing")
    )
    volume_trigger = when(
        col("requests") > threshold, greatest("crossing", "first_untagged")
    )
    reason = when(col("alert") == col("first_giveaway"), "agent").otherwise("volume")
    return (
        flagged_rows.groupBy("ip", "requests")
        .agg(aggregate_trigger("first_giveaway"), aggregate_trigger("first_untagged"))
        .join(threshold_crossings, "ip", "left")
        .withColumn("alert", least("first_giveaway", volume_trigger))
        .select("ip", "alert.*", reason.alias("reason"))
    )
