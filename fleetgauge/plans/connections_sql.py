"""DuckDB SQL equivalents of the connection jobs."""

from fleetgauge.plans.shared_sql import (
    DATABASES_CTE,
    LATEST_POLLS_CTE,
    SESSIONS_CTE,
    IS_USER_CONNECTION,
)

CONNECTIONS_BY_DATABASE = f"""
WITH {SESSIONS_CTE}
SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY connection_count DESC, database_name)::INT AS position
FROM (SELECT server_name, lower(database_name) AS database_name, count(*) AS connection_count
      FROM sessions WHERE {IS_USER_CONNECTION} GROUP BY ALL)
"""

CONNECTION_DETAIL = """
SELECT DISTINCT server_name, lower(database_name) AS database_name,
       lower(rtrim(nt_domain, ' ')) AS nt_domain, lower(rtrim(nt_username, ' ')) AS nt_username,
       lower(rtrim(login_name, ' ')) AS login_name, lower(rtrim(program_name, ' ')) AS program_name,
       lower(rtrim(host_name, ' ')) AS host_name, login_time,
       lower(rtrim(cmd, ' ')) AS cmd, lower(rtrim(net_address, ' ')) AS net_address
FROM session_samples WHERE is_user_process AND lower(database_name) = 'ledger'
"""

_SESSION_FLAGS = """quoted_identifier arithabort ansi_null_dflt_on ansi_defaults ansi_warnings ansi_padding ansi_nulls
    concat_null_yields_null""".split()
SESSION_SETTINGS = f"""
WITH {SESSIONS_CTE}
SELECT server_name, settings.language AS language,
       {", ".join(f"CASE settings.{flag} WHEN 0 THEN 'OFF' WHEN 1 THEN 'ON' END AS {flag}" for flag in _SESSION_FLAGS)},
       CASE settings.isolation_level WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'ReadUncomitted' WHEN 2 THEN 'ReadCommitted'
           WHEN 3 THEN 'Repeatable' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot' END AS isolation_level,
       settings.lock_timeout AS lock_timeout, settings.deadlock_priority AS deadlock_priority,
       count(DISTINCT (session_id, login_time)) AS connections, count(*) AS sightings
FROM sessions WHERE is_user_process GROUP BY ALL
"""

DATABASE_USAGE_AUDIT = f"""
WITH {LATEST_POLLS_CTE}, {DATABASES_CTE}, used AS (
    SELECT server_name, database_id, count(DISTINCT (session_id, login_time)) AS seen,
           max(sampled_at) AS last_connection
    FROM session_samples WHERE is_user_process GROUP BY ALL
)
SELECT server_name, database_id, name AS database_name, coalesce(seen, 0) AS connections, last_connection,
       connections = 0 AS is_unused,
       (SELECT max(backup_finish_date) FROM backup_sets b WHERE b.server_name = d.server_name
        AND lower(b.database_name) = lower(d.name) AND backup_type = 'D') AS last_full_backup
FROM dbs d LEFT JOIN used USING (server_name, database_id) WHERE database_id > 4 AND source_database_id IS NULL
"""
