"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

TAGGED = "coalesce(ua_is_bot > 0, false)"
ANY_TAG = "coalesce(ua_is_bot <> 0, false)"
NOT_CONFIRMED_BOT = "ua_is_bot IS DISTINCT FROM 1"

BOT_KEYWORD_PATTERN = "'[bB][oO][tT]|[sS][pP][iI][dD][eE][rR]|[cC][rR][aA][wW][lL]'"
SUSPICIOUS = f"coalesce(regexp_matches(ua_header, {BOT_KEYWORD_PATTERN}), false)"

NIGHT = "hour(ts) BETWEEN 0 AND 7"

LACKS_NODE_ID = """(node_id IS NULL AND (
    url IS NOT NULL OR title IS NOT NULL OR main_rubric_id IS NOT NULL
    OR content_is_longread IS NOT NULL OR content_editor_id IS NOT NULL
    OR content_author_ids IS NOT NULL))"""

DEVICE_FLAG_COUNT = "((ua_is_pc IS TRUE)::INT + (ua_is_mobile IS TRUE)::INT + (ua_is_tablet IS TRUE)::INT)"
DEVICE_COUNT = """(bool_or(ua_is_pc IS TRUE)::INT + bool_or(ua_is_mobile IS TRUE)::INT
    + bool_or(ua_is_tablet IS TRUE)::INT)"""

# Whether schedule row `s` is on air at the `ts` of point `p`.
ON_AIR = """(s.start_ts <= p.ts
    AND epoch_us(p.ts) <= epoch_us(s.start_ts) + s.dur::HUGEINT * 1000000)"""

POPULAR_TYPES = """
    SELECT event_type, count(*) AS programmes FROM tv_schedule WHERE event_type <> 'Прочее'
    GROUP BY event_type ORDER BY programmes DESC, event_type LIMIT 10"""


def page_views(unit: str, table: str = "site_hits") -> str:
    """Build SQL that counts page views per time ``unit``, returning ``ts`` and ``requests``."""
    return f"""
    SELECT date_trunc('{unit}', ts) AS ts, count(*) AS requests
    FROM {table} WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1"""


def with_neighbours(series_sql: str, partition_clause: str = "") -> str:
    """Build SQL that adds ``is_peak``, ``is_drop`` and stats over the ten rows on each side."""
    return f"""
    SELECT *, max(requests) OVER around AS runner_up, avg(requests) OVER around AS neighbour_mean,
           lag(ts) OVER along IS NOT NULL AND lead(ts) OVER along IS NOT NULL AS is_inner,
           is_inner AND requests > max(requests) OVER around AS is_peak,
           is_inner AND requests < min(requests) OVER around AS is_drop
    FROM ({series_sql})
    WINDOW along AS ({partition_clause} ORDER BY ts),
           around AS ({partition_clause} ORDER BY ts
                      ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)"""


def with_verdict(peaks_sql: str) -> str:
    """Build SQL that adds ``matches``, ``show_line`` and ``verdict`` to each peak."""
    return f"""
    SELECT *, CASE WHEN show_line IS NOT NULL THEN 'justified'
                   WHEN matches = 0 THEN 'unmatched' ELSE 'unjustified' END AS verdict
    FROM (
        SELECT p.*, count(s.line_no) AS matches,
               min(s.line_no) FILTER (popular.event_type IS NOT NULL) AS show_line
        FROM ({peaks_sql}) p
        LEFT JOIN tv_schedule s ON {ON_AIR}
        LEFT JOIN ({POPULAR_TYPES}) popular ON popular.event_type = s.event_type
        GROUP BY ALL)"""


def page_steps(events_sql: str, order: str) -> str:
    """Build SQL that adds an index, lagged values and ``anomaly_type`` per session in ``order``."""
    return f"""
    SELECT *, page_view_order_number - previous_number AS delta,
           CASE WHEN delta < 0 THEN 'reset' WHEN delta > 1 THEN 'skip' END AS anomaly_type
    FROM (
        SELECT *, randpas_user_agent_id AS user_id, randpas_session_id AS session_id,
               row_number() OVER along - 1 AS event_index, lag(ts) OVER along AS previous_ts,
               lag(page_view_order_number) OVER along AS previous_number
        FROM ({events_sql})
        WHERE {NOT_CONFIRMED_BOT} AND randpas_user_agent_id IS NOT NULL
          AND randpas_session_id IS NOT NULL AND page_view_order_number IS NOT NULL
        WINDOW along AS (PARTITION BY randpas_user_agent_id, randpas_session_id
                         ORDER BY {order}))"""


def as_number(expr: str) -> str:
    """Build SQL that casts a plain decimal string to a double, giving null for anything else."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                     THEN try_cast(trim({expr}) AS DOUBLE) END"""
