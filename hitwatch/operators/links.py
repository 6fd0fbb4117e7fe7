"""IP addresses linked by shared visitor cookies.

A bot that rotates IPs stays under any per-IP threshold, but often keeps its cookie.
IPs and visitors form a bipartite graph, so a cookie seen with n IPs needs n edges
rather than n^2 pairwise links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    substr,
)

from hitwatch.functions.bots import is_tagged
from hitwatch.operators.graph import EDGES_PER_TASK, connected_components, nearest_seeds
from hitwatch.operators.skew import broadcast_if_tiny, lookup_join
from hitwatch.sources.schemas import VISITOR
from hitwatch.sources.workspace import stage

# Node IDs are prefixed with their type. IPs sort first, so a component's minimum node is an IP.
_ADDRESS, _VISITOR = "a", "v"


def _ip_from_node(node_col: str) -> Column:
    return substr(col(node_col), lit(len(_ADDRESS) + 1))


def _ip_visitor_counts(events: DataFrame) -> DataFrame:
    """Count total and tagged rows per IP ``node`` and ``visitor`` node (null without a cookie)."""
    counts = (
        events.where(col("ip") != "")
        .groupBy("ip", VISITOR)
        .agg(count("*").alias("requests"), count_if(is_tagged()).alias("tagged"))
    )
    nodes = counts.select(
        concat(lit(_ADDRESS), "ip").alias("node"),
        concat(lit(_VISITOR), nullif(VISITOR, lit(""))).alias("visitor"),
        "requests",
        "tagged",
    )
    return stage(nodes).rows


def _build_edges(pair_counts: DataFrame) -> DataFrame:
    """Build IP-visitor edges, excluding the many single-IP visitors, which cannot link IPs."""
    pairs = pair_counts.where(col("visitor").isNotNull()).select("node", "visitor")
    multi_ip_visitors = stage(pairs.groupBy("visitor").count().where(col("count") > 1))
    edges = lookup_join(pairs, multi_ip_visitors, "visitor", weight="count", peer=True)
    return edges.select(col("visitor").alias("a"), col("node").alias("b"))


def linked_ip_groups(
    events: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-empty IP with the first IP, size and traffic of its connected component."""
    pair_counts = _ip_visitor_counts(events)
    components = connected_components(_build_edges(pair_counts), edges_per_task)
    members = stage(
        pair_counts.groupBy("node")
        .agg(F.sum("requests").alias("requests"), F.sum("tagged").alias("tagged"))
        .join(broadcast_if_tiny(components.select("node", "component")), "node", "left")
    ).rows
    component_stats = stage(
        members.where(col("component").isNotNull())
        .groupBy("component")
        .agg(
            count("*").alias("group_ips"),
            F.sum("requests").alias("group_requests"),
            F.sum("tagged").alias("group_tagged"),
        )
    )
    joined = lookup_join(
        members, component_stats, "component", weight="group_ips", how="left", peer=True
    )
    return joined.select(
        _ip_from_node("node").alias("ip"),
        coalesce(_ip_from_node("component"), _ip_from_node("node")).alias("group_ip"),
        coalesce("group_ips", lit(1)).alias("group_ips"),
        coalesce("group_requests", "requests").alias("group_requests"),
        coalesce("group_tagged", "tagged").alias("group_tagged"),
    )


def distance_to_bots(
    events: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each IP linked to a bot-tagged IP, with its nearest bot and distance in ``hops``."""
    pair_counts = _ip_visitor_counts(events)
    bot_nodes = pair_counts.where(col("tagged") > 0).select("node").distinct()
    reachable = nearest_seeds(_build_edges(pair_counts), bot_nodes, edges_per_task)
    return reachable.where(col("node").startswith(_ADDRESS)).select(
        _ip_from_node("node").alias("ip"),
        (col("steps") / 2).cast("int").alias("hops"),
        _ip_from_node("seed").alias("nearest_bot"),
    )
