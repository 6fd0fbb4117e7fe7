"""DuckDB SQL reference queries for :mod:`hitwatch.plans.bots`."""

from hitwatch.plans.common_sql import (
    BOT_KEYWORD_PATTERN,
    NIGHT,
    SUSPICIOUS,
    TAGGED,
    as_number,
)

_CLASSIFIED_CTE = f"""judged AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS request_count,
           {SUSPICIOUS} AS suspicious_ua, {TAGGED} AS is_tagged,
           NOT is_tagged AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot
    FROM site_hits WHERE ip IS NOT NULL)"""

_CLASS_COUNTS = """count(*) FILTER (NOT is_tagged AND NOT is_hidden_bot) AS humans,
    count(*) FILTER (is_tagged) AS tagged, count(*) FILTER (is_hidden_bot) AS hidden"""

HIDDEN_BOT_JOB_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT file_name, ts, event, ip, ua_is_bot, ua_header, request_count, suspicious_ua, is_hidden_bot
FROM judged WHERE is_tagged OR is_hidden_bot
"""

HIDDEN_BOTS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT * EXCLUDE (is_tagged), is_tagged OR is_hidden_bot AS is_bot FROM judged
UNION ALL
SELECT *, NULL, {SUSPICIOUS}, {SUSPICIOUS} AND NOT {TAGGED}, {SUSPICIOUS} OR {TAGGED}
FROM site_hits WHERE ip IS NULL
"""

BOT_TAG_READINGS_SQL = f"""
SELECT source, raw_value, count(*) AS records, coalesce(number > 0, false) AS by_number,
       coalesce(number = 1, false) AS by_equals_one, coalesce(truth, false) AS by_truth
FROM (SELECT 'site_hits' AS source, ua_is_bot::VARCHAR AS raw_value,
             ua_is_bot::DOUBLE AS number, ua_is_bot <> 0 AS truth
      FROM site_hits
      UNION ALL
      SELECT 'legacy_hits', ua_is_bot, {as_number("ua_is_bot")}, ua_is_bot <> '' FROM legacy_hits)
GROUP BY ALL
"""

SUSPICIOUS_USER_AGENTS_SQL = f"""
SELECT ua_header, lower(regexp_extract(ua_header, {BOT_KEYWORD_PATTERN})) AS keyword, count(*) AS requests,
       count(*) FILTER (NOT {TAGGED}) AS untagged_requests, count(DISTINCT ip) AS unique_ips
FROM site_hits WHERE {SUSPICIOUS} GROUP BY ua_header
"""

TOP_BOTS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT ip, (row_number() OVER (ORDER BY max(request_count) DESC, ip))::INT AS place,
       max(request_count) AS total_requests, min(ts) AS first_seen, max(ts) AS last_seen,
       bool_or(is_hidden_bot) AS is_hidden
FROM judged WHERE is_tagged OR is_hidden_bot GROUP BY ip
QUALIFY place <= 10
"""

BOT_DETECTION_TOTALS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT count(*) AS records, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
       count(DISTINCT ip) AS unique_ips, {_CLASS_COUNTS},
       (tagged + hidden) / nullif(records, 0) AS bot_share,
       hidden / nullif(records, 0) AS hidden_share
FROM judged
"""

BOT_CLASS_BY_HOUR_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT hour(ts)::INT AS hour, count(*) AS requests, {_CLASS_COUNTS}
FROM judged WHERE ts IS NOT NULL GROUP BY 1
"""

BOT_THRESHOLD_SWEEP_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT threshold, count(DISTINCT ip) FILTER (request_count > threshold) AS ips_over,
       count(*) FILTER (is_hidden) AS hidden_rows,
       count(DISTINCT ip) FILTER (is_hidden) AS hidden_ips,
       hidden_rows / nullif(count(ip), 0) AS hidden_share
FROM (SELECT *, NOT is_tagged AND (request_count > threshold OR suspicious_ua) AS is_hidden
      FROM (SELECT unnest([25, 50, 100, 200, 500, 1000]) AS threshold) LEFT JOIN judged ON true)
GROUP BY threshold
"""

IP_BURST_RATES_SQL = """
SELECT ip, count(*) AS requests, max(recent) AS peak_requests,
       first(ts ORDER BY recent DESC, ts) AS peak_at
FROM (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts)
                                    RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
      FROM site_hits WHERE ip IS NOT NULL AND ts IS NOT NULL)
GROUP BY ip
"""

IP_REQUEST_RHYTHM_SQL = """
WITH seconds AS (
    SELECT DISTINCT ip, epoch(date_trunc('second', ts))::BIGINT AS second
    FROM site_hits WHERE event = 'page_view' AND ip IS NOT NULL AND ts IS NOT NULL),
pauses AS (
    SELECT ip, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap FROM seconds)
SELECT ip, sum(n)::BIGINT AS gaps, first(gap ORDER BY n DESC, gap) AS usual_gap_seconds,
       max(n) / gaps AS usual_gap_share,
       gaps >= 20 AND usual_gap_share >= 0.5 AND usual_gap_seconds > 1 AS keeps_a_beat
FROM (SELECT ip, gap, count(*) AS n FROM pauses WHERE gap IS NOT NULL GROUP BY ip, gap)
GROUP BY ip
"""

BOT_EVIDENCE_OVERLAP_SQL = f"""
SELECT by_tag, by_agent, by_volume, by_night, count(*) AS addresses, sum(n)::BIGINT AS requests
FROM (SELECT count(*) AS n, bool_or({TAGGED}) AS by_tag, bool_or({SUSPICIOUS}) AS by_agent,
             n > 100 AS by_volume, count(*) FILTER ({NIGHT}) > 100 AS by_night
      FROM site_hits WHERE ip IS NOT NULL GROUP BY ip)
GROUP BY ALL
"""

PEAKS_WITHOUT_BOTS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT *, row_number() OVER (ORDER BY requests DESC, ts) AS place_all,
       row_number() OVER (ORDER BY humans DESC, ts) AS place_human
FROM (SELECT date_trunc('minute', ts) AS ts, count(*) AS requests, {_CLASS_COUNTS}
      FROM judged WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1)
QUALIFY place_all <= 10 OR place_human <= 10
"""

_LINK_CTES = """
sightings AS (SELECT DISTINCT ip, randpas_user_agent_id AS visitor FROM site_hits
              WHERE ip <> '' AND randpas_user_agent_id <> ''),
links AS (SELECT DISTINCT a.ip AS here, b.ip AS there
          FROM sightings a JOIN sightings b USING (visitor) WHERE a.ip <> b.ip)"""

LINKED_ADDRESS_GROUPS_SQL = f"""
WITH RECURSIVE {_LINK_CTES},
labels(ip, group_ip) USING KEY (ip) AS (
    SELECT DISTINCT ip, ip FROM site_hits WHERE ip <> ''
    UNION ALL
    SELECT there, min(changed.group_ip)
    FROM labels changed JOIN links ON here = changed.ip
    JOIN recurring.labels known ON known.ip = there
    WHERE changed.group_ip < known.group_ip GROUP BY there),
totals AS (
    SELECT group_ip, count(DISTINCT ip) AS group_ips, count(*) AS group_requests,
           count(*) FILTER ({TAGGED}) AS group_tagged
    FROM labels JOIN site_hits USING (ip) GROUP BY group_ip)
SELECT ip, group_ip, group_ips, group_requests, group_tagged
FROM labels JOIN totals USING (group_ip)
"""

BOT_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINK_CTES},
reached(ip, hops, nearest_bot) USING KEY (ip) AS (
    SELECT DISTINCT ip, 0, ip FROM site_hits WHERE ip <> '' AND {TAGGED}
    UNION ALL
    SELECT there, min(frontier.hops) + 1, min(frontier.nearest_bot)
    FROM reached frontier JOIN links ON here = frontier.ip
    LEFT JOIN recurring.reached known ON known.ip = there
    WHERE known.ip IS NULL GROUP BY there)
SELECT * FROM reached
"""
