"""DuckDB SQL equivalents of the queries in :mod:`hitwatch.plans.peaks`."""

from hitwatch.plans.common_sql import (
    ON_AIR,
    POPULAR_TYPES,
    page_views,
    with_neighbours,
    with_verdict,
)

_MINUTE_SERIES = page_views("minute")
_TOP_TEN = "ORDER BY requests DESC, ts LIMIT 10"

MINUTE_LOCAL_MAXIMA_SQL = f"""
SELECT ts, requests, CASE WHEN is_peak THEN requests END AS local_max
FROM ({with_neighbours(_MINUTE_SERIES)})
"""

SPIKE_SCHEDULE_JOB_SQL = f"""
SELECT ts, requests, local_max, matches, verdict,
       title AS show_title, event_type AS show_type, channel_id AS show_channel
FROM ({with_verdict(MINUTE_LOCAL_MAXIMA_SQL + _TOP_TEN)})
LEFT JOIN tv_schedule ON line_no = show_line
"""

PEAK_MATCHES_EXPORT_SQL = f"""
SELECT ts, requests,
       coalesce(list(struct_pack(title, event_type, channel_id) ORDER BY line_no)
                FILTER (line_no IS NOT NULL), []) AS matched_shows
FROM ({_MINUTE_SERIES} {_TOP_TEN}) p LEFT JOIN tv_schedule s ON {ON_AIR}
GROUP BY ts, requests
"""

SECOND_LOCAL_MAXIMA_SQL = f"""
SELECT ts, requests, runner_up FROM ({with_neighbours(page_views("second"))}) WHERE is_peak
"""

_NODE_MINUTE_SERIES = """
    SELECT *, requests / sum(requests) OVER (PARTITION BY ts) AS site_share
    FROM (SELECT node_id, date_trunc('minute', ts) AS ts, count(*) AS requests
          FROM site_hits WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1, 2)"""

CONTENT_LOCAL_PEAKS_SQL = f"""
SELECT node_id, ts, requests, site_share
FROM ({with_neighbours(_NODE_MINUTE_SERIES, "PARTITION BY node_id")})
WHERE is_peak AND node_id IS NOT NULL
"""

PEAK_TOP_PAGES_SQL = f"""
SELECT p.ts, (row_number() OVER (PARTITION BY p.ts ORDER BY count(*) DESC, url))::INT AS place,
       url, count(*) AS views, count(*) / requests AS share
FROM ({_MINUTE_SERIES} {_TOP_TEN}) p JOIN site_hits h ON date_trunc('minute', h.ts) = p.ts
WHERE event = 'page_view' AND url IS NOT NULL
GROUP BY p.ts, requests, url
QUALIFY place <= 5
"""

TRAFFIC_OUTAGES_SQL = """
SELECT lag(minute) OVER along + INTERVAL 1 MINUTE AS gap_start, minute AS gap_end,
       date_diff('minute', gap_start, gap_end) AS silent_minutes,
       lag(requests) OVER along AS requests_before, requests AS requests_after
FROM (SELECT date_trunc('minute', ts) AS minute, count(*) AS requests
      FROM site_hits WHERE ts IS NOT NULL GROUP BY 1)
WINDOW along AS (ORDER BY minute)
QUALIFY silent_minutes >= 10
"""

PROGRAMME_TYPE_RATING_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY programmes DESC, event_type))::INT AS place
FROM ({POPULAR_TYPES})
"""

MINUTE_SHOW_MATCHES_SQL = f"""
SELECT ts, requests, line_no, title, event_type, channel_id
FROM ({_MINUTE_SERIES}) p LEFT JOIN tv_schedule s ON {ON_AIR}
"""

LOCAL_PEAK_VERDICTS_SQL = f"""
SELECT ts, requests, row_number() OVER (ORDER BY requests DESC, ts) AS place,
       matches, verdict, show_line
FROM ({with_verdict(MINUTE_LOCAL_MAXIMA_SQL + "WHERE is_peak")})
"""

_MINUTE_AND_HOUR_SERIES = f"""
    SELECT 1 AS width_minutes, * FROM ({_MINUTE_SERIES})
    UNION ALL SELECT 60, * FROM ({page_views("hour")})"""

TRAFFIC_DROPS_SQL = f"""
SELECT width_minutes, ts, requests, neighbour_mean,
       (SELECT count(*) FROM tv_schedule
        WHERE dur >= 0 AND epoch_us(ts) - epoch_us(start_ts) - dur::HUGEINT * 1000000
              BETWEEN 0 AND width_minutes * 60000000::BIGINT) AS shows_ended
FROM ({with_neighbours(_MINUTE_AND_HOUR_SERIES, "PARTITION BY width_minutes")})
WHERE is_drop
"""

SHOW_AUDIENCE_SQL = f"""
SELECT line_no, s.title, event_type, channel_id,
       count(p.ts) AS page_views, count(*) FILTER (ua_is_bot > 0) AS bot_views,
       count(DISTINCT ip) AS unique_ips, count(DISTINCT randpas_session_id) AS sessions
FROM tv_schedule s LEFT JOIN (SELECT * FROM site_hits WHERE event = 'page_view') p ON {ON_AIR}
GROUP BY ALL
"""

PROGRAMME_TYPE_LIFT_SQL = f"""
WITH minutes AS ({_MINUTE_SERIES}),
covered AS (SELECT DISTINCT event_type, ts, requests FROM minutes p JOIN tv_schedule s ON {ON_AIR}),
types AS (SELECT event_type, count(*) AS programmes FROM tv_schedule
          WHERE event_type IS NOT NULL GROUP BY event_type)
SELECT *, mean_on / mean_off AS lift
FROM (
    SELECT event_type, programmes, count(ts) AS minutes_on, avg(requests) AS mean_on,
           ((SELECT sum(requests) FROM minutes) - coalesce(sum(requests), 0))
               / nullif((SELECT count(*) FROM minutes) - count(ts), 0) AS mean_off
    FROM types LEFT JOIN covered USING (event_type)
    GROUP BY event_type, programmes)
"""
