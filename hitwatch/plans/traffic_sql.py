"""DuckDB SQL equivalents of the exact queries in :mod:`hitwatch.plans.traffic`."""

from hitwatch.plans.common_sql import ANY_TAG, NIGHT


def _profile_sql(condition: str) -> str:
    return f"""
SELECT CASE WHEN grouping(date) = 0 THEN 'date' WHEN grouping(hour) = 0 THEN 'hour'
            ELSE 'total' END AS level,
       date, hour, count(*) AS requests, count(DISTINCT ip) AS unique_ips,
       count(*) FILTER ({ANY_TAG}) AS bots, requests - bots AS humans,
       bots / nullif(requests, 0) AS bot_share,
       min(ts)::DATE AS first_date, max(ts)::DATE AS last_date
FROM (SELECT *, ts::DATE AS date, hour(ts)::INT AS hour FROM site_hits WHERE {condition})
GROUP BY GROUPING SETS ((), (date), (hour))
HAVING grouping(date, hour) = 3 OR date IS NOT NULL OR hour IS NOT NULL
"""


def _heavy_hitter_rows_sql(condition: str) -> str:
    return f"""
WITH period AS (SELECT *, {ANY_TAG} AS is_bot FROM site_hits WHERE {condition})
SELECT ts, ip, is_bot, hour(ts)::INT AS hour, minute(ts)::INT AS minute, ua_header
FROM period WHERE ip IN (SELECT ip FROM period GROUP BY ip, is_bot HAVING count(*) > 100)
"""


TRAFFIC_OVERVIEW_JOB_SQL = _profile_sql("true")

NIGHT_TRAFFIC_PROFILE_SQL = f"""
SELECT * EXCLUDE (humans, first_date, last_date) FROM ({_profile_sql(NIGHT)})
"""

NIGHT_ACTIVITY_JOB_SQL = _heavy_hitter_rows_sql(NIGHT)

HOUR_DRILLDOWN_JOB_SQL = _heavy_hitter_rows_sql(
    "ts::DATE = '2024-10-03' AND hour(ts) = 19"
)

TOP_IPS_SQL = """
SELECT ip, count(*) AS requests, (row_number() OVER (ORDER BY count(*) DESC, ip))::INT AS place
FROM site_hits WHERE ip IS NOT NULL GROUP BY ip
QUALIFY place <= 10
"""

NIGHT_HEAVY_HITTERS_SQL = f"""
SELECT ip, {ANY_TAG} AS is_bot, count(*) FILTER ({NIGHT}) AS requests,
       requests / count(ts) AS night_share
FROM site_hits WHERE ip IS NOT NULL GROUP BY 1, 2 HAVING requests > 100
"""

HEAVY_HITTER_SUMMARY_SQL = f"""
SELECT is_bot, count(*) AS hitters, avg(requests) AS avg_requests, max(requests) AS max_requests
FROM ({NIGHT_HEAVY_HITTERS_SQL}) GROUP BY is_bot
"""

NIGHT_REPEAT_OFFENDERS_SQL = f"""
WITH heavy AS (
    SELECT ip, ts::DATE AS night, count(*) AS requests
    FROM site_hits WHERE ip IS NOT NULL AND {NIGHT} GROUP BY 1, 2
    HAVING count(*) FILTER ({ANY_TAG}) > 100 OR count(*) FILTER (NOT {ANY_TAG}) > 100),
numbered AS (
    SELECT *, night - (row_number() OVER (PARTITION BY ip ORDER BY night))::INT AS streak
    FROM heavy)
SELECT ip, count(*) AS heavy_nights, min(night) AS first_night, max(night) AS last_night,
       max(nights) AS longest_streak, sum(requests)::BIGINT AS requests
FROM (SELECT *, count(*) OVER (PARTITION BY ip, streak) AS nights FROM numbered) GROUP BY ip
"""

EVERY_HOUR_OVERVIEW_SQL = f"""
SELECT hour_start, sum(n)::BIGINT AS requests, count(DISTINCT ip) AS unique_ips,
       sum(n * is_bot::INT)::BIGINT AS bots, bots / requests AS bot_share,
       requests / nullif(unique_ips, 0) AS requests_per_ip,
       count(ip) FILTER (n > 100) AS heavy_hitters
FROM (SELECT date_trunc('hour', ts) AS hour_start, ip, {ANY_TAG} AS is_bot, count(*) AS n
      FROM site_hits WHERE ts IS NOT NULL GROUP BY ALL)
GROUP BY hour_start
"""

EVERY_HOUR_TOP_IPS_SQL = f"""
SELECT hour_start, ip,
       (row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, ip))::INT AS place,
       requests, is_bot
FROM (SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS requests,
             bool_or({ANY_TAG}) AS is_bot
      FROM site_hits WHERE ts IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10
"""
