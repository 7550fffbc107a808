"""DuckDB SQL for the silent server alerts after all samples have arrived."""

from fleetgauge.plans.shared_sql import REQUESTS_CTE, SAMPLE_KEY

SILENT_SERVER_ALERTS = f"""
WITH {REQUESTS_CTE}, samples AS (
    SELECT {SAMPLE_KEY}, count(DISTINCT session_id) FILTER (blocked) AS blocked_sessions,
           max(wait_time) FILTER (blocked) AS max_wait_time
    FROM requests GROUP BY ALL
)
SELECT server_name, sampled_at AS last_seen, sampled_at + INTERVAL 5 MINUTE AS alert_at, blocked_sessions,
       max_wait_time, lead(sampled_at) OVER in_order AS resumed_at,
       lead(blocked_sessions > 0) OVER in_order AS still_blocked
FROM samples WINDOW in_order AS (PARTITION BY server_name ORDER BY sampled_at)
QUALIFY blocked_sessions > 0 AND coalesce(resumed_at, max(sampled_at) OVER ()) > alert_at
"""
