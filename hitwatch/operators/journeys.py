"""Session transitions between IP addresses and between site sections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, log2, struct

from hitwatch.operators.sequences import number_sequences
from hitwatch.operators.series import is_page_view
from hitwatch.operators.skew import hot_key_predicate, lookup_join
from hitwatch.sources.schemas import SESSION
from hitwatch.sources.workspace import stage


def _session_visits(events: DataFrame, place_col: str) -> DataFrame:
    """Select each timestamped event's session and place. An empty cookie is not a valid session."""
    valid_events = events.where((col(SESSION) != "") & col("ts").isNotNull())
    return valid_events.select(
        col(SESSION).alias("session_id"), "ts", col(place_col).alias("place")
    )


def _transitions(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by time and place, add ``previous_place`` and drop each session's first."""
    numbered = number_sequences(
        visits,
        keys=["session_id"],
        order=["ts", "place"],
        is_long=hot_key_predicate(visits, ["session_id"]),
        carry=["place"],
    )
    return numbered.where(col("position") > 0)


def shared_sessions(events: DataFrame) -> DataFrame:
    """Return the sessions seen from multiple IPs, with their number of IP switches.

    A phone that leaves its home network switches once. A cookie used concurrently by several
    machines repeatedly switches back to an earlier IP; ``returns`` counts those switches.
    """
    visits = _session_visits(events.where(col("ip") != ""), "ip")
    multi_ip_sessions = stage(
        visits.groupBy("session_id")
        .agg(count("*").alias("requests"), count_distinct("place").alias("addresses"))
        .where(col("addresses") > 1)
    )
    multi_ip_visits = lookup_join(
        visits, multi_ip_sessions, "session_id", weight="requests"
    )
    return (
        _transitions(stage(multi_ip_visits).rows)
        .groupBy(*multi_ip_sessions.rows.columns)
        .agg(count_if(col("place") != col("previous_place")).alias("switches"))
        .withColumn("returns", col("switches") - (col("addresses") - 1))
    )


def navigation_surprise(
    events: DataFrame, section_col: str = "main_rubric_id"
) -> DataFrame:
    """Score each session by how unlikely its navigation path is.

    Transitions between consecutive page views form a Markov chain over the values of
    ``section_col``, including null. ``surprise_bits`` is the mean ``-log2`` probability of a
    session's transitions. Readers following links score low; crawlers using a URL list score high.
    """
    transition = struct(
        col("previous_place").alias("origin"), col("place").alias("target")
    )
    session_transitions = stage(
        _transitions(_session_visits(events.where(is_page_view()), section_col))
        .groupBy("session_id", transition.alias("move"))
        .agg(count("*").alias("moves"))
    ).rows
    origin_total = F.sum("all_moves").over(Window.partitionBy("move.origin"))
    markov_chain = stage(
        session_transitions.groupBy("move")
        .agg(F.sum("moves").alias("all_moves"), count("*").alias("sessions"))
        .withColumn("bits", log2(origin_total / col("all_moves")))
    )
    mean_bits = F.sum(col("bits") * col("moves")) / F.sum("moves")
    return (
        lookup_join(session_transitions, markov_chain, "move", weight="sessions")
        .groupBy("session_id")
        .agg(F.sum("moves").alias("moves"), mean_bits.alias("surprise_bits"))
    )
