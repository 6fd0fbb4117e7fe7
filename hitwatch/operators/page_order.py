"""Detection of resets and skips in the page number sequence of a visitor's session.

A step between consecutive rows is a ``reset`` if the number decreases and a ``skip`` if it
increases by more than 1. Rows with bot tag 1 are excluded, and events are deduplicated.

The functions operate on *pages*, the narrow projection of events returned by :func:`page_events`.
Skewed sessions, which hold a large share of all rows, are detected first and processed in chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from hitwatch.functions.bots import is_confirmed_bot
from hitwatch.functions.identity import FINGERPRINT
from hitwatch.operators.cleaning import event_fingerprint
from hitwatch.operators.sequences import number_sequences
from hitwatch.operators.skew import hot_key_predicate
from hitwatch.sources.schemas import PAGE_NUMBER, SESSION, VISITOR

SESSION_KEYS = ("user_id", "session_id")
TIME_ORDER = ("ts", PAGE_NUMBER)
STEP_COLUMNS = ("event_index", PAGE_NUMBER, "previous_number", "delta", "anomaly_type")


def page_events(
    events: DataFrame,
    visitor_col: str = VISITOR,
    session_col: str = SESSION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the session keys, ordering columns, ``is_bot``, fingerprint and ``keep`` columns."""
    return events.select(
        col(visitor_col).alias("user_id"),
        col(session_col).alias("session_id"),
        *TIME_ORDER,
        is_confirmed_bot().alias("is_bot"),
        event_fingerprint(events),
        *keep,
    )


def is_orderable(order_by: str = "ts") -> Column:
    """Match non-bot rows with a non-null visitor, session, page number and ``order_by`` value."""
    not_null_checks = (
        f"{name} IS NOT NULL" for name in (*SESSION_KEYS, PAGE_NUMBER, order_by)
    )
    return expr(" AND ".join(["NOT is_bot", *not_null_checks]))


def _classify_steps(numbered: DataFrame) -> DataFrame:
    current = col(PAGE_NUMBER)
    previous = col("previous_number")
    anomaly_type = when(current < previous, "reset").when(
        current > try_add(previous, lit(1)), "skip"
    )
    return numbered.withColumnsRenamed(
        {"position": "event_index", f"previous_{PAGE_NUMBER}": "previous_number"}
    ).withColumns(
        {"delta": try_subtract(current, previous), "anomaly_type": anomaly_type}
    )


def _classify_steps_by_time(
    pages: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    numbered = number_sequences(
        pages.select(*keys, *TIME_ORDER, *ties),
        keys=keys,
        order=[*TIME_ORDER, *ties],
        is_long=hot_key_predicate(pages, SESSION_KEYS),
        carry=[PAGE_NUMBER],
    )
    return _classify_steps(numbered)


def steps_by_time(pages: DataFrame, ties: Sequence[str] = (FINGERPRINT,)) -> DataFrame:
    """Order each session's pages by time, page number and ``ties``, and classify every step.

    Pages are deduplicated on these columns. ``anomaly_type`` is null for a normal step.
    """
    return _classify_steps_by_time(pages.where(is_orderable()), SESSION_KEYS, ties)


def classify_events(pages: DataFrame) -> DataFrame:
    """Classify steps like :func:`steps_by_time`, but keep every distinct event and add its ``role``.

    The role is ``ordered``, ``bot``, or ``unordered`` (missing a key, timestamp or page number).
    The last two go through the same shuffle so they can be counted without rescanning the events.
    """
    role = (
        when(is_orderable(), "ordered")
        .when(col("is_bot"), "bot")
        .otherwise("unordered")
    )
    events = _classify_steps_by_time(
        pages.withColumn("role", role), [*SESSION_KEYS, "role"], [FINGERPRINT]
    )
    anomaly_type = when(col("role") == "ordered", col("anomaly_type"))
    return events.withColumn("anomaly_type", anomaly_type)


def anomalies(steps: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Filter classified steps to resets and skips."""
    anomalous_steps = steps.where(col("anomaly_type").isNotNull())
    return anomalous_steps.select(*SESSION_KEYS, *STEP_COLUMNS, *extra_cols)


def summarise_segments(steps: DataFrame) -> DataFrame:
    """Summarise ``steps`` that cover only a segment of each session.

    Returns every anomaly, plus the first row of each segment with the segment's ``length`` and
    ``last_number``.
    """
    first_rows = steps.groupBy(*SESSION_KEYS).agg(
        F.min("event_index").alias("event_index"),
        *(min_by(name, "event_index").alias(name) for name in TIME_ORDER),
        count("*").alias("length"),
        max_by(PAGE_NUMBER, "event_index").alias("last_number"),
    )
    return first_rows.unionByName(anomalies(steps, "ts"), allowMissingColumns=True)


def offset_segment_anomalies(summaries: DataFrame) -> DataFrame:
    """Return anomalies of segments preceded by ``pages_before`` pages ending in ``number_before``."""
    shifted_cols = {
        "event_index": col("event_index") + col("pages_before"),
        "previous_number": coalesce("previous_number", "number_before"),
    }
    return anomalies(_classify_steps(summaries.withColumns(shifted_cols)), "ts")


def order_breaks_per_session(events: DataFrame) -> DataFrame:
    """Count resets and skips as ``order_breaks`` for each session that has any.

    Rows with the same timestamp and page number have a delta of 0, so duplicates do not affect
    the result and the wide columns can be pruned from the scan.
    """
    anomalous_steps = anomalies(steps_by_time(page_events(events), ties=()))
    return anomalous_steps.groupBy("session_id").agg(count("*").alias("order_breaks"))


def _anomaly_aggregates() -> list[Column]:
    kind = col("anomaly_type")
    return [
        count_if(kind == "reset").alias("resets"),
        count_if(kind == "skip").alias("skips"),
    ]


def event_counts() -> list[Column]:
    """Return aggregates for :func:`classify_events`: rows per cleaning step, resets and skips."""
    role = col("role")
    return [
        count("*").alias("without_copies"),
        count_if(role != "bot").alias("without_bots"),
        count_if(role == "unordered").alias("dropped_for_nulls"),
        *_anomaly_aggregates(),
    ]


def shares(counts: DataFrame) -> DataFrame:
    """Unpivot :func:`event_counts` into reset, skip and normal rows with their percentages."""
    counts_by_kind = counts.selectExpr(
        "resets AS reset",
        "skips AS skip",
        "resets + skips AS anomalous",
        "without_bots AS total",
        "total - anomalous AS normal",
    ).unpivot(["total", "anomalous"], ["reset", "skip", "normal"], "kind", "records")
    scaled_count = 100.0 * col("records")
    anomaly_percent = when(
        col("kind") != "normal", try_divide(scaled_count, "anomalous")
    )
    return counts_by_kind.select(
        "kind",
        "records",
        try_divide(scaled_count, "total").alias("record_percent"),
        anomaly_percent.alias("anomaly_percent"),
    )


def anomalies_by_user_agent(events: DataFrame) -> DataFrame:
    """Count steps, resets and skips per user agent, attributing each step to its later row."""
    return (
        steps_by_time(
            page_events(events, keep=["ua_header"]), ties=["ua_header", FINGERPRINT]
        )
        .where(col("event_index") > 0)
        .groupBy("ua_header")
        .agg(count("*").alias("transitions"), *_anomaly_aggregates())
        .withColumn("fault_rate", expr("(resets + skips) / transitions"))
    )


def anomalies_by_arrival(deliveries: DataFrame) -> DataFrame:
    """Detect resets and skips with events ordered by their first delivery.

    ``out_of_order`` flags anomalies whose event is older than the one delivered before it, which
    indicates a transport problem rather than an error in the tracker's numbering.
    """
    pages = page_events(deliveries, keep=["delivery_id"]).where(
        is_orderable("delivery_id")
    )
    first_deliveries = pages.groupBy(*SESSION_KEYS, *TIME_ORDER, FINGERPRINT).agg(
        F.min("delivery_id").alias("delivery_id")
    )
    numbered = number_sequences(
        first_deliveries.drop(FINGERPRINT),
        keys=SESSION_KEYS,
        order=["delivery_id"],
        is_long=hot_key_predicate(pages, SESSION_KEYS),
        carry=TIME_ORDER,
    )
    out_of_order = coalesce(col("ts") < col("previous_ts"), lit(False))
    anomalous_steps = anomalies(
        _classify_steps(numbered), out_of_order.alias("out_of_order"), "delivery_id"
    )
    return anomalous_steps.select("delivery_id", *anomalous_steps.columns[:-1])
