"""DuckDB reference queries for the connection tables after all samples are processed."""

from fleetgauge.plans.shared_sql import SESSION_KEY, SESSIONS_CTE, IS_USER_CONNECTION

COLLECT_CONNECTIONS = f"""
SELECT DISTINCT {SESSION_KEY}, database_name, rtrim(nt_domain, ' ') AS nt_domain, rtrim(nt_username, ' ') AS nt_username,
       rtrim(login_name, ' ') AS login_name, rtrim(program_name, ' ') AS program_name,
       rtrim(host_name, ' ') AS host_name, login_time, rtrim(cmd, ' ') AS cmd, rtrim(net_address, ' ') AS net_address
FROM session_samples WHERE {IS_USER_CONNECTION}
"""

CONNECTION_WINDOW_COUNTS = f"""
WITH {SESSIONS_CTE}
SELECT server_name, lower(database_name) AS database_name, window_start, count(*) AS sightings,
       count(DISTINCT (session_id, login_time)) AS connections,
       count(DISTINCT (session_id, login_time)) FILTER (login_time >= window_start) AS new_connections
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start FROM sessions)
WHERE {IS_USER_CONNECTION} GROUP BY ALL
"""
