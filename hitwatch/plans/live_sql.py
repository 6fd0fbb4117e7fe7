"""Batch DuckDB SQL for the final results of the exact queries in :mod:`hitwatch.plans.live`."""

from hitwatch.plans.common_sql import (
    ANY_TAG,
    DEVICE_COUNT,
    LACKS_NODE_ID,
    NOT_CONFIRMED_BOT,
    SUSPICIOUS,
    TAGGED,
    page_steps,
    page_views,
    with_neighbours,
    with_verdict,
)

TIMELY = """(
    SELECT * FROM hit_feed
    WHERE ts BETWEEN received_ts - INTERVAL 1 HOUR AND received_ts + INTERVAL 1 HOUR)"""

_TIMELY_EVENTS = f"SELECT DISTINCT * EXCLUDE (delivery_id, received_ts) FROM {TIMELY}"

STREAM_CLEAN_HITS_SQL = f"{_TIMELY_EVENTS} WHERE {NOT_CONFIRMED_BOT}"

STREAM_MISSING_NODES_SQL = f"""
SELECT date_trunc('hour', received_ts) AS hour_start,
       count(*) FILTER (NOT {LACKS_NODE_ID}) AS passed,
       count(*) FILTER ({LACKS_NODE_ID}) AS quarantined, quarantined / count(*) AS problem_share
FROM hit_feed GROUP BY 1
"""

STREAM_MINUTE_PAGE_VIEWS_SQL = """
SELECT date_trunc('minute', h.ts) AS ts, count(*) AS requests,
       count(*) FILTER (received_ts > h.ts + INTERVAL 1 HOUR) AS late_requests,
       max(received_ts) AS last_received
FROM hit_feed h WHERE event = 'page_view' AND h.ts IS NOT NULL GROUP BY 1
"""

_PEAKS = f"SELECT ts, requests FROM ({with_neighbours(page_views('minute', TIMELY))}) WHERE is_peak"

STREAM_SPIKE_ALERTS_SQL = (
    f"SELECT ts, requests, matches, verdict FROM ({with_verdict(_PEAKS)})"
)

STREAM_HEAVY_HITTERS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, ip,
       {ANY_TAG} AS is_bot, count(*) AS requests
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {TIMELY} WHERE ip IS NOT NULL)
GROUP BY 1, 2, 3 HAVING requests > 100
"""

STREAM_HIDDEN_BOT_ALERTS_SQL = f"""
SELECT ip, delivery_id, received_ts,
       CASE WHEN by_agent THEN 'agent' ELSE 'volume' END AS reason, requests_so_far
FROM (SELECT *, NOT {TAGGED} AND {SUSPICIOUS} AS by_agent, count(*) OVER so_far AS requests_so_far,
             bool_or(NOT {TAGGED}) OVER so_far AS has_untagged
      FROM hit_feed WHERE ip IS NOT NULL WINDOW so_far AS (PARTITION BY ip ORDER BY delivery_id))
WHERE by_agent OR (requests_so_far > 100 AND has_untagged)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY delivery_id) = 1
"""

STREAM_PAGE_ORDER_SQL = f"""
SELECT user_id, session_id, event_index, ts, page_view_order_number, previous_number, delta,
       anomaly_type
FROM ({page_steps(_TIMELY_EVENTS, "ts, page_view_order_number")}) WHERE anomaly_type IS NOT NULL
"""

STREAM_VISITOR_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, randpas_user_agent_id AS user_id,
           ts > lag(ts) OVER (PARTITION BY randpas_user_agent_id ORDER BY ts) + INTERVAL 30 MINUTE
               AS after_pause
    FROM {TIMELY} WHERE randpas_user_agent_id IS NOT NULL)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(*) FILTER (event = 'page_view') AS page_views, {DEVICE_COUNT} AS device_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit
      FROM paused)
GROUP BY user_id, visit
"""

STREAM_OUTAGE_ALERTS_SQL = """
WITH silences AS (
    SELECT received_ts AS silent_from, received_ts + INTERVAL 5 MINUTE AS alert_at,
           lead(received_ts) OVER (ORDER BY received_ts) AS resumed_at
    FROM (SELECT DISTINCT received_ts FROM hit_feed
          WHERE abs(epoch_us(received_ts) - epoch_us(ts)) <= 60000000)
)
SELECT *, (SELECT count(*) FROM hit_feed
           WHERE received_ts > silent_from AND received_ts < coalesce(resumed_at, 'infinity'))
          AS stale_rows
FROM silences WHERE coalesce(resumed_at, (SELECT max(received_ts) FROM hit_feed)) > alert_at
"""
