"""How fast and how evenly an address sends its requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
)

from hitwatch.functions.clock import MINUTE, SECOND, floor_to, from_micros, to_micros
from hitwatch.operators.bots import drop_null_ips
from hitwatch.operators.sequences import distributed_running_sums, number_sequences
from hitwatch.operators.series import is_page_view
from hitwatch.operators.skew import hot_key_predicate

# An address keeps a beat if it has at least this many gaps and one length makes up this share.
# One second is no beat: any crowd behind one address fills every second.
MIN_PERIODIC_GAPS = 20
MIN_PERIODIC_SHARE = 0.5


def _request_times(events: DataFrame) -> DataFrame:
    timed = drop_null_ips(events).where(col("ts").isNotNull())
    return timed.select("ip", to_micros("ts").alias("at"))


def burst_rates(events: DataFrame, span_seconds: int = 60) -> DataFrame:
    """Each address's greatest number of rows within ``span_seconds``, and when it was reached.

    An address's timeline is cut into blocks, and rows near a block's end are lent to the next, so
    a busy address is spread over many tasks. A block that holds a flood is split further.
    """
    if span_seconds < 1:
        raise ValueError(f"the span must be at least one second, not {span_seconds}")
    span = span_seconds * SECOND
    width = max(15 * MINUTE, span)
    home = floor_to(col("at"), width)
    reach = floor_to(col("at") + span, width)
    blocks = _request_times(events).withColumn(
        "block", explode(sequence(home, reach, lit(width).cast("bigint")))
    )
    is_flood = hot_key_predicate(blocks, ["block", "ip"])
    loads = _rolling_counts(
        blocks if is_flood is None else blocks.where(~is_flood), span
    )
    if is_flood is not None:
        loads = loads.unionByName(_hot_key_rolling_counts(blocks.where(is_flood), span))
    highest_first = struct((-col("load")).alias("negated_load"), "at")
    return (
        loads.where(col("block") == home)
        .groupBy("ip")
        .agg(F.sum("entered").alias("requests"), F.min(highest_first).alias("peak"))
        .select(
            "ip",
            "requests",
            (-col("peak.negated_load")).alias("peak_requests"),
            from_micros(col("peak.at")).alias("peak_at"),
        )
    )


def _rolling_counts(blocks: DataFrame, span: int) -> DataFrame:
    """The load is a difference of running counts; a sliding frame is added up anew for each row."""
    in_block = Window.partitionBy("ip", "block").orderBy("at")
    so_far, too_old = (
        count("*").over(in_block.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -span)
    )
    return blocks.withColumns({"entered": lit(1), "load": so_far - too_old})


def _hot_key_rolling_counts(blocks: DataFrame, span: int) -> DataFrame:
    """Each row enters the span and exits it later. Sums of these changes can be cut anywhere."""
    changes = blocks.selectExpr(
        "ip", "block", f"stack(2, at, 1, 0, at + {span}, 0, 1) AS (at, entered, exited)"
    )
    return distributed_running_sums(
        changes, keys=["ip", "block"], order="at", values=["entered", "exited"]
    ).selectExpr(*blocks.columns, "entered", "entered_so_far - exited_so_far AS load")


def request_periodicity(
    events: DataFrame,
    min_gaps: int = MIN_PERIODIC_GAPS,
    min_share: float = MIN_PERIODIC_SHARE,
) -> DataFrame:
    """The most common pause between each address's page views, and how much it dominates.

    People read for varying lengths of time, while a script that polls slowly enough to stay under
    every volume threshold still ``keeps_a_beat``. Gaps lie between the clock seconds in which the
    address viewed a page; of equally common ones the shortest is the usual one.
    """
    views = _request_times(events.where(is_page_view())).withColumn(
        "at", floor_to(col("at"), SECOND)
    )
    seconds = number_sequences(
        views,
        keys=["ip"],
        order=["at"],
        is_long=hot_key_predicate(views, ["ip"]),
        carry=["at"],
    )
    gaps = F.sum("count")
    share = F.max("count") / F.sum("count")
    usual = min_by("gap", struct(-col("count"), "gap"))
    return (
        seconds.where(col("position") > 0)
        .groupBy("ip", expr(f"(at - previous_at) div {SECOND}").alias("gap"))
        .count()
        .groupBy("ip")
        .agg(
            gaps.alias("gaps"),
            usual.alias("usual_gap_seconds"),
            share.alias("usual_gap_share"),
            ((gaps >= min_gaps) & (share >= min_share) & (usual > 1)).alias(
                "keeps_a_beat"
            ),
        )
    )
