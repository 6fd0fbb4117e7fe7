"""DuckDB SQL equivalents of the :mod:`hitwatch.plans.intervals` queries that need no model."""

from hitwatch.plans.common_sql import TAGGED

INTERVAL_FEATURES_SQL = f"""
SELECT width_minutes,
       time_bucket(to_minutes(width_minutes), ts, TIMESTAMP '1970-01-01') AS time_interval,
       count(ip) AS requests, count(DISTINCT ip) AS unique_ips, avg({TAGGED}::INT) AS bot_ratio,
       count(*) FILTER ({TAGGED}) AS bot_count, count(*) FILTER (NOT {TAGGED}) AS human_count
FROM (SELECT ts, ip, ua_is_bot, unnest([1, 5, 15, 60]) AS width_minutes
      FROM site_hits WHERE ts IS NOT NULL)
GROUP BY 1, 2
"""

CLIPPED_BASELINE_OUTLIERS_SQL = """
WITH RECURSIVE passes AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS time_interval, count(ip) AS requests,
           0 AS pass, false AS removed, true AS group_changed
    FROM site_hits WHERE ts IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY hour(time_interval))
    FROM (
        SELECT time_interval, requests, pass + 1,
               (n * requests - total) * (n * requests - total)
                   > 9 * (n * squares - total * total) AS removed
        FROM (SELECT time_interval, requests, pass, count(*) OVER hours AS n,
                     sum(requests) OVER hours AS total,
                     sum(requests * requests) OVER hours AS squares
              FROM passes WHERE group_changed AND NOT removed
              WINDOW hours AS (PARTITION BY hour(time_interval)))))
SELECT time_interval, requests, CASE WHEN removed THEN pass END AS removed_in,
       avg(requests) FILTER (NOT removed) OVER hours AS baseline_mean,
       stddev_pop(requests) FILTER (NOT removed) OVER hours AS baseline_sd
FROM passes WHERE removed OR NOT group_changed
WINDOW hours AS (PARTITION BY hour(time_interval))
"""
