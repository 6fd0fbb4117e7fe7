"""DuckDB SQL reference queries for :mod:`hitwatch.plans.content`."""

from hitwatch.plans.common_sql import LACKS_NODE_ID

MISSING_NODE_JOB_SQL = f"""
SELECT file_name, ts, event, ip, randpas_session_id, url, title, main_rubric_id,
       content_is_longread, content_editor_id, content_author_ids
FROM site_hits WHERE {LACKS_NODE_ID}
"""

MISSING_NODE_REASONS_SQL = f"""
SELECT unnest(['url', 'title', 'main_rubric_id',
               'content_is_longread', 'content_editor_id', 'content_author_ids']) AS column_name,
       unnest([count(url), count(title), count(main_rubric_id), count(content_is_longread),
               count(content_editor_id), count(content_author_ids)]) AS filled,
       count(*) AS problem_rows
FROM site_hits WHERE {LACKS_NODE_ID}
"""

MISSING_NODE_TOP_URLS_SQL = """
SELECT url, count(*) AS problem_rows,
       (row_number() OVER (ORDER BY count(*) DESC, url))::INT AS place
FROM site_hits WHERE node_id IS NULL AND url IS NOT NULL GROUP BY url
QUALIFY place <= 5
"""

LEGACY_MISSING_NODES_SQL = """
SELECT file_name, count(*) AS records, count(*) FILTER (no_id) AS missing_ids,
       count(*) FILTER (no_id AND (url IS NOT NULL OR title IS NOT NULL OR has_rubric))
           AS problem_rows,
       count(url) FILTER (no_id) AS with_url, count(title) FILTER (no_id) AS with_title,
       count(*) FILTER (no_id AND has_rubric) AS with_rubric
FROM (SELECT *, coalesce(isnan(node_id), true) AS no_id,
             NOT coalesce(isnan(main_rubric_id), true) AS has_rubric FROM legacy_hits)
GROUP BY file_name
"""

NODE_ID_RECOVERY_SQL = """
SELECT url, count(*) - count(node_id) AS problem_rows, count(DISTINCT node_id) AS candidates,
       CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
       CASE WHEN candidates = 1 THEN min(node_id) END AS node_id
FROM site_hits WHERE url IS NOT NULL GROUP BY url HAVING problem_rows > 0
"""
