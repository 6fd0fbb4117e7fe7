"""DuckDB SQL equivalents of the queries in :mod:`hitwatch.plans.sessions`."""

from hitwatch.plans.common_sql import (
    DEVICE_COUNT,
    LACKS_NODE_ID,
    NIGHT,
    NOT_CONFIRMED_BOT,
    SUSPICIOUS,
    TAGGED,
    DEVICE_FLAG_COUNT,
    page_steps,
)

_EVENTS = "SELECT DISTINCT * EXCLUDE (file_name) FROM site_hits"
_TIMED_EVENTS = f"{_EVENTS} WHERE ts IS NOT NULL"
_BY_TIME = "ts, page_view_order_number"
_ANOMALY_COLUMNS = """user_id, session_id, event_index, page_view_order_number, previous_number, delta,
    anomaly_type"""

PAGE_ORDER_JOB_SQL = f"""
SELECT {_ANOMALY_COLUMNS} FROM ({page_steps(_TIMED_EVENTS, _BY_TIME)}) WHERE anomaly_type IS NOT NULL
"""

PAGE_ORDER_SHARES_SQL = f"""
WITH totals AS (
    SELECT count(*) FILTER (anomaly_type = 'reset') AS resets,
           count(*) FILTER (anomaly_type = 'skip') AS skips,
           (SELECT count(*) FROM ({_EVENTS}) WHERE {NOT_CONFIRMED_BOT}) AS total
    FROM ({PAGE_ORDER_JOB_SQL}))
SELECT kind, records, 100 * records / nullif(total, 0) AS record_percent,
       CASE WHEN kind <> 'normal' THEN 100 * records / nullif(resets + skips, 0) END
           AS anomaly_percent
FROM (SELECT *, unnest(['reset', 'skip', 'normal']) AS kind,
             unnest([resets, skips, total - resets - skips]) AS records FROM totals)
"""

_FIRST_DELIVERIES = """
    SELECT * EXCLUDE (delivery_id, received_ts), min(delivery_id) AS delivery_id
    FROM hit_feed GROUP BY ALL"""

PAGE_ORDER_BY_ARRIVAL_SQL = f"""
SELECT delivery_id, {_ANOMALY_COLUMNS}, coalesce(ts < previous_ts, false) AS out_of_order
FROM ({page_steps(_FIRST_DELIVERIES, "delivery_id")}) WHERE anomaly_type IS NOT NULL
"""

PAGE_ORDER_BY_AGENT_SQL = f"""
SELECT ua_header, count(*) AS transitions, count(*) FILTER (anomaly_type = 'reset') AS resets,
       count(*) FILTER (anomaly_type = 'skip') AS skips,
       (resets + skips) / transitions AS fault_rate
FROM ({page_steps(_TIMED_EVENTS, _BY_TIME + ", ua_header NULLS FIRST")})
WHERE event_index > 0 GROUP BY ua_header
"""

DEVICE_USAGE_JOB_SQL = f"""
WITH multi AS (
    SELECT file_name, randpas_session_id, true AS is_multi FROM site_hits
    GROUP BY 1, 2 HAVING {DEVICE_COUNT} > 1),
marked AS (
    SELECT *, randpas_session_id AS id
    FROM site_hits LEFT JOIN multi USING (file_name, randpas_session_id))
SELECT file_name, count(DISTINCT id) AS sessions,
       count(DISTINCT id) FILTER (ua_is_pc) / nullif(sessions, 0) AS pc_share,
       count(DISTINCT id) FILTER (ua_is_mobile) / nullif(sessions, 0) AS mobile_share,
       count(DISTINCT id) FILTER (ua_is_tablet) / nullif(sessions, 0) AS tablet_share,
       count(DISTINCT id) FILTER (is_multi) / nullif(sessions, 0) AS multi_share,
       count(DISTINCT id) FILTER (coalesce(ua_is_pc, ua_is_mobile, ua_is_tablet) IS NULL)
           / nullif(sessions, 0) AS null_share,
       count(is_multi) AS multi_device_rows, count(*) - count(is_multi) AS single_device_rows,
       count(*) FILTER ({DEVICE_FLAG_COUNT} > 1) AS conflict_rows
FROM marked GROUP BY file_name
"""

DEVICE_FLAG_CONFLICTS_SQL = f"""
SELECT file_name, ts, randpas_session_id, ua_header, ua_is_pc, ua_is_mobile, ua_is_tablet,
       {DEVICE_FLAG_COUNT} AS true_flags
FROM site_hits WHERE true_flags > 1
"""

MULTI_DEVICE_SESSIONS_SQL = f"""
SELECT randpas_session_id AS session_id, bool_or(ua_is_pc IS TRUE) AS uses_pc,
       bool_or(ua_is_mobile IS TRUE) AS uses_mobile, bool_or(ua_is_tablet IS TRUE) AS uses_tablet,
       {DEVICE_COUNT} AS device_count, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM site_hits WHERE randpas_session_id IS NOT NULL GROUP BY 1 HAVING device_count > 1
"""

MULTI_DEVICE_MARKS_SQL = f"""
SELECT file_name, ts, event, randpas_session_id,
       coalesce(devices > 1, false) AS multi_by_types, coalesce(flags > 1, false) AS multi_by_flags
FROM site_hits
LEFT JOIN (SELECT randpas_session_id, {DEVICE_COUNT} AS devices, sum({DEVICE_FLAG_COUNT}) AS flags
           FROM site_hits GROUP BY 1) USING (randpas_session_id)
"""

SESSIONS_BY_HOUR_SQL = """
SELECT hour(ts)::INT AS hour, count(DISTINCT randpas_session_id) AS sessions,
       count(DISTINCT randpas_session_id) FILTER (ua_is_pc) AS pc_sessions,
       count(DISTINCT randpas_session_id) FILTER (ua_is_mobile) AS mobile_sessions,
       count(DISTINCT randpas_session_id) FILTER (ua_is_tablet) AS tablet_sessions
FROM site_hits WHERE ts IS NOT NULL GROUP BY 1
"""

SESSION_ANOMALY_SCORECARD_SQL = f"""
WITH sessions AS (
    SELECT randpas_session_id AS session_id, count(*) AS requests,
           count(*) FILTER ({NIGHT}) AS night_rows, {DEVICE_COUNT} AS device_count,
           count(ip) FILTER ({TAGGED} OR request_count > 100 OR {SUSPICIOUS}) AS bot_rows,
           count(*) FILTER ({LACKS_NODE_ID}) AS missing_nodes
    FROM (SELECT *, count(*) OVER (PARTITION BY ip) AS request_count FROM site_hits)
    WHERE randpas_session_id IS NOT NULL GROUP BY 1),
breaks AS (
    SELECT session_id, count(anomaly_type) AS n
    FROM ({page_steps("SELECT * FROM site_hits WHERE ts IS NOT NULL", _BY_TIME)}) GROUP BY 1)
SELECT sessions.*, coalesce(n, 0) AS order_breaks FROM sessions LEFT JOIN breaks USING (session_id)
"""

SHARED_SESSIONS_SQL = """
SELECT session_id, count(*) AS requests, count(DISTINCT ip) AS addresses,
       count(*) FILTER (ip <> previous_ip) AS switches, switches - addresses + 1 AS returns
FROM (SELECT randpas_session_id AS session_id, ip,
             lag(ip) OVER (PARTITION BY randpas_session_id ORDER BY ts, ip) AS previous_ip
      FROM site_hits WHERE randpas_session_id <> '' AND ip <> '' AND ts IS NOT NULL)
GROUP BY session_id HAVING addresses > 1
"""

NAVIGATION_SURPRISE_SQL = """
WITH stops AS (
    SELECT DISTINCT randpas_session_id AS session_id, ts, main_rubric_id AS target FROM site_hits
    WHERE event = 'page_view' AND randpas_session_id <> '' AND ts IS NOT NULL),
steps AS (
    SELECT *, lag(target) OVER along AS origin FROM stops
    WINDOW along AS (PARTITION BY session_id ORDER BY ts, target NULLS FIRST)
    QUALIFY row_number() OVER along > 1),
rated AS (
    SELECT session_id,
           count(*) OVER (PARTITION BY origin, target) / count(*) OVER (PARTITION BY origin) AS p
    FROM steps)
SELECT session_id, count(*) AS moves, avg(-log2(p)) AS surprise_bits FROM rated GROUP BY session_id
"""
