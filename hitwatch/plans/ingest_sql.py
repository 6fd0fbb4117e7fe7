"""DuckDB SQL reference queries for :mod:`hitwatch.plans.ingest`."""

from hitwatch.plans.common_sql import (
    ANY_TAG,
    DEVICE_COUNT,
    LACKS_NODE_ID,
    NIGHT,
    NOT_CONFIRMED_BOT,
    SUSPICIOUS,
    TAGGED,
    as_number,
)

_TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_LEGACY_TIME = rf"""
    CASE WHEN regexp_full_match(ts, '\d{{4}}-\d\d-\d\d[ T]{_TIME_OF_DAY}(\.\d{{1,6}})?')
          AND ts NOT LIKE '0000%' THEN try_cast(ts AS TIMESTAMP) END"""

_ISO_CLOCK = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
_ISO_FORMAT = rf"^(\d{{4}}-\d\d-\d\d({_ISO_CLOCK})?)(Z| ?[+-]\d\d(:?\d\d)?)?$"

_ISO_TIME = f"""
    CASE WHEN ts NOT LIKE '0000%'
         THEN try_cast(regexp_extract(ts, '{_ISO_FORMAT}', 1) AS TIMESTAMP) END"""

_FILE_DATE = r"try_cast(regexp_extract(file_name, '^data_(\d{4}-\d\d-\d\d)\.parquet$', 1) AS DATE)"

CLEAN_HITS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (file_name) FROM site_hits WHERE {NOT_CONFIRMED_BOT}"
)

DAILY_FILE_AUDIT_SQL = f"""
WITH events AS (
    SELECT * EXCLUDE (file_name), list(DISTINCT file_name) AS files FROM site_hits GROUP BY ALL),
per_event AS (
    SELECT file_name, count(*) AS distinct_events,
           count(*) FILTER ({NOT_CONFIRMED_BOT}) AS clean_events,
           count(*) FILTER (list_min(files) < file_name) AS seen_before
    FROM (SELECT *, unnest(files) AS file_name FROM events) GROUP BY file_name)
SELECT file_name, count(*) AS records, distinct_events, clean_events, seen_before,
       count(*) FILTER (ts::DATE < {_FILE_DATE}) AS late_rows,
       count(*) - count(ts) AS null_ts, count(*) - count(ip) AS null_ip,
       count(*) - count(randpas_session_id) AS null_session
FROM site_hits JOIN per_event USING (file_name) GROUP BY ALL
"""

LEGACY_FILE_ACCEPTANCE_SQL = f"""
SELECT file_name, count(*) AS records, count(*) FILTER (coalesce(ts, '') = '') AS missing_ts,
       count(*) FILTER (ts <> '' AND parsed IS NULL) AS bad_ts, bad_ts = 0 AS accepted,
       min(parsed) AS first_ts, max(parsed) AS last_ts
FROM (SELECT *, {_LEGACY_TIME} AS parsed FROM legacy_hits) GROUP BY file_name
"""


def _both_layouts_cte(legacy_ts_expr: str) -> str:
    return f"""both_layouts AS (
    SELECT 'site_hits' AS source, * REPLACE (ua_is_bot::DOUBLE AS ua_is_bot) FROM site_hits
    UNION ALL BY NAME
    SELECT 'legacy_hits' AS source, randpass_session_id AS randpas_session_id, * REPLACE (
        {legacy_ts_expr} AS ts, {as_number("ua_is_bot")} AS ua_is_bot,
        ua_is_pc <> 0 AS ua_is_pc, ua_is_mobile <> 0 AS ua_is_mobile,
        CASE WHEN node_id = floor(node_id) THEN try_cast(node_id AS BIGINT) END AS node_id,
        CASE WHEN main_rubric_id = floor(main_rubric_id)
             THEN try_cast(main_rubric_id AS BIGINT) END AS main_rubric_id)
    FROM legacy_hits)"""


COLUMN_FILL_DRIFT_SQL = f"""
WITH {_both_layouts_cte(_ISO_TIME)},
per_file AS (
    SELECT file_name, count(*) AS records,
           count(COLUMNS(* EXCLUDE (source, file_name, randpass_session_id)))
    FROM both_layouts GROUP BY file_name)
SELECT file_name, records, column_name, filled / records AS filled_share,
       median(filled / records) OVER (PARTITION BY column_name) AS usual_share,
       abs(filled_share - usual_share) > 0.05 AS has_drifted
FROM (UNPIVOT per_file ON COLUMNS(* EXCLUDE (file_name, records))
      INTO NAME column_name VALUE filled)
"""

FEED_TOLERANCE_SWEEP_SQL = """
SELECT received_ts::DATE AS date, tolerance_seconds, count(*) AS deliveries,
       count(*) FILTER (ts < received_ts - to_seconds(tolerance_seconds)) AS late,
       count(*) FILTER (ts > received_ts + to_seconds(tolerance_seconds)) AS early,
       (count(ts) - late - early) / deliveries AS kept_share
FROM (SELECT *, unnest([10, 60, 600, 3600, 21600, 86400]) AS tolerance_seconds FROM hit_feed)
GROUP BY 1, 2
"""

MIXED_LAYOUT_NORMALIZE_SQL = f"""
WITH {_both_layouts_cte(_LEGACY_TIME)}
SELECT source, file_name, ts, ts::DATE AS date, hour(ts)::INT AS hour, minute(ts)::INT AS minute,
       event, ip, {TAGGED} AS is_bot, ua_header, ua_is_pc IS TRUE AS ua_is_pc,
       ua_is_mobile IS TRUE AS ua_is_mobile, ua_is_tablet IS TRUE AS ua_is_tablet,
       randpas_session_id AS session_id, randpas_user_agent_id AS user_id, page_view_order_number,
       node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
       content_author_ids
FROM both_layouts WHERE ts IS NOT NULL
"""

FEED_STORE_MERGE_SQL = """
WITH stored AS (SELECT DISTINCT * EXCLUDE (file_name) FROM site_hits),
added AS (SELECT * EXCLUDE (delivery_id, received_ts) FROM hit_feed EXCEPT SELECT * FROM stored)
SELECT ts::DATE AS date, count(*) FILTER (kind = 'stored') AS stored_before,
       count(*) FILTER (kind = 'delivered') AS delivered,
       count(*) FILTER (kind = 'added') AS inserted, stored_before + inserted AS stored_after
FROM (SELECT ts, 'stored' AS kind FROM stored
      UNION ALL SELECT ts, 'delivered' FROM hit_feed
      UNION ALL SELECT ts, 'added' FROM added)
GROUP BY 1
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

SCHEDULE_CSV_LOAD_SQL = rf"""
WITH split AS (
    SELECT line_no, regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{4}}') AS well_formed,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)] AS fields
    FROM schedule_lines WHERE raw_line NOT IN ('', 'start_ts,dur,title,event_type,channel_id')),
judged AS (
    SELECT line_no,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN fields[1] IS NOT NULL AND (
                     NOT regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d {_TIME_OF_DAY}')
                     OR fields[1] LIKE '0000%'
                     OR try_cast(fields[1] AS TIMESTAMP) IS NULL) THEN 'bad_start'
                WHEN NOT regexp_full_match(fields[2], '-?\d{{1,9}}')
                  OR NOT regexp_full_match(fields[5], '-?\d{{1,9}}') THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS ok
    FROM split)
SELECT line_no, status, ok[1]::TIMESTAMP AS start_ts, ok[2]::BIGINT AS dur,
       start_ts + to_microseconds(dur * 1000000) AS end_ts,
       ok[3] AS title, ok[4] AS event_type, ok[5]::BIGINT AS channel_id
FROM judged
"""


def _latest_listings(table: str) -> str:
    return f"""
    SELECT channel_id, start_ts, arg_max(struct_pack(dur, title, event_type), line_no) AS details
    FROM {table} WHERE channel_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY 1, 2"""


SCHEDULE_UPSERT_SQL = f"""
WITH delivery AS ({SCHEDULE_CSV_LOAD_SQL})
SELECT channel_id, start_ts, unnest(coalesce(delivered.details, stored.details)),
       CASE WHEN stored.details IS NULL THEN 'inserted'
            WHEN coalesce(delivered.details, stored.details) IS DISTINCT FROM stored.details
            THEN 'updated' ELSE 'unchanged' END AS action
FROM ({_latest_listings("tv_schedule")}) stored
FULL JOIN ({_latest_listings("delivery")}) delivered USING (channel_id, start_ts)
"""

DAILY_DETECTOR_BACKFILL_SQL = f"""
WITH found AS (
    SELECT file_name, 'hidden_bots' AS detector, 1 AS finding FROM site_hits WHERE ip IS NOT NULL
    QUALIFY NOT {TAGGED} AND (count(*) OVER (PARTITION BY file_name, ip) > 100 OR {SUSPICIOUS})
    UNION ALL
    SELECT file_name, 'night_heavy_hitters', 1 FROM site_hits WHERE ip IS NOT NULL AND {NIGHT}
    GROUP BY file_name, ip, {ANY_TAG} HAVING count(*) > 100
    UNION ALL
    SELECT file_name, 'multi_device', 1 FROM site_hits WHERE randpas_session_id IS NOT NULL
    GROUP BY file_name, randpas_session_id HAVING {DEVICE_COUNT} > 1
    UNION ALL
    SELECT file_name, 'missing_node', 1 FROM site_hits WHERE {LACKS_NODE_ID}),
expected AS (
    SELECT file_name,
           unnest(['hidden_bots', 'night_heavy_hitters', 'multi_device', 'missing_node'])
               AS detector
    FROM (SELECT DISTINCT file_name FROM site_hits))
SELECT file_name, detector, count(finding) AS findings
FROM expected LEFT JOIN found USING (file_name, detector) GROUP BY 1, 2
"""

MINUTE_ACTIVITY_UPSERT_SQL = """
SELECT date_trunc('minute', ts) AS ts, count(*) AS requests,
       count(DISTINCT file_name) AS files, max(file_name) AS last_file
FROM site_hits WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1
"""

BOT_REGISTER_UPSERT_SQL = f"""
SELECT ip, min(file_name) FILTER (is_tagged OR is_suspicious OR so_far > 100) AS caught_in,
       count(*) AS requests, count(*) FILTER (is_tagged) AS tagged_rows,
       count(*) FILTER (NOT is_tagged AND (is_suspicious OR total > 100)) AS hidden_rows,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, {TAGGED} AS is_tagged, {SUSPICIOUS} AS is_suspicious,
             count(*) OVER (PARTITION BY ip ORDER BY file_name) AS so_far,
             count(*) OVER (PARTITION BY ip) AS total
      FROM site_hits WHERE ip IS NOT NULL)
GROUP BY ip HAVING caught_in IS NOT NULL
"""
