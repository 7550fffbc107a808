"""DuckDB SQL equivalents of the fleet checks."""

from fleetgauge.plans.shared_sql import (
    CONTROL_ROWS_CTE,
    DATABASES_CTE,
    LATEST_POLLS_CTE,
    JOB_RUNS_CTE,
    SESSION_JOB_ID,
    divide_and_round,
)

_NOW = "TIMESTAMP '2024-01-31'"
_FILES_CTE = "files AS (SELECT server_name, unnest(database_files, recursive := true) FROM polls)"

TARGET_SERVERS = """
SELECT server_name, count(*) AS matching_jobs FROM agent_jobs
WHERE starts_with(lower(job_name), 'sqldeploy ') AND NOT contains(lower(server_name), 'prod') GROUP BY ALL
"""

_SNAPSHOT_FILES_CTES = f"""{LATEST_POLLS_CTE}, {DATABASES_CTE}, {_FILES_CTE}, targets AS ({TARGET_SERVERS}), snapshots AS (
    SELECT * FROM dbs JOIN files USING (server_name, database_id) WHERE source_database_id IS NOT NULL)"""

RECENT_FAILED_JOBS = f"""
WITH {JOB_RUNS_CTE}
SELECT server_name, job_id, job_name, max(started) AS last_failure, count(DISTINCT started) AS failures
FROM runs WHERE run_status = 0 AND started > {_NOW} - INTERVAL 1 DAY AND starts_with(lower(job_name), 'sqldeploy ')
GROUP BY ALL
"""

BASELINE_STATUS_CHECK = f"""
WITH {JOB_RUNS_CTE}, {LATEST_POLLS_CTE}, {CONTROL_ROWS_CTE}
SELECT 'failure' AS finding, server_name, job_name AS name, max(started) AS last_failure
FROM runs WHERE run_status = 0 AND starts_with(lower(job_name), 'base ')
GROUP BY server_name, job_id, job_name HAVING last_failure > {_NOW} - INTERVAL 2 DAY
UNION ALL BY NAME
SELECT 'running' AS finding, server_name, subject AS name, detail01, detail02 FROM controls
WHERE lower(subject) = 'job_control_base' AND NOT contains(lower(server_name), 'prod')
  AND server_name IN (SELECT server_name FROM agent_jobs WHERE lower(job_name) = 'base 00 - controller')
"""

DEPLOY_QUEUE_CHECK = f"""
WITH queue AS (
    SELECT *, lower(rtrim(status, ' ')) AS state, lower(rtrim(process, ' ')) AS kind,
           lower(rtrim(database_name, ' ')) AS target,
           date_diff('minute', date_trunc('minute', start_date), date_trunc('minute', coalesce(mod_date, {_NOW})))
               AS minutes
    FROM deploy_requests
)
SELECT deploy_id, server_name, database_name, process, status, start_date,
       date_diff('minute', date_trunc('minute', start_date), {_NOW}) AS elapsed_minutes,
       (SELECT sum(minutes) // count(minutes) FROM queue o
        WHERE o.server_name = q.server_name AND o.kind = q.kind AND o.target = q.target)::BIGINT AS average_minutes,
       state LIKE 'in-work%error' AS is_error
FROM queue q JOIN ({TARGET_SERVERS}) USING (server_name) WHERE state LIKE 'in-work%' OR state = 'pending'
"""

SNAPSHOT_ORPHANS = rf"""
WITH {_SNAPSHOT_FILES_CTES}, searched AS (
    SELECT DISTINCT server_name, lower(coalesce(
        regexp_extract(physical_name, '(?s)^.*\\'), '\\' || server_name || '\' || server_name || '_nxt\')) AS folder
    FROM targets LEFT JOIN snapshots USING (server_name)
)
SELECT server_name, regexp_extract(path, '(?s)^.*\\') AS folder_name, regexp_extract(path, '[^\\]*$') AS file_name
FROM (SELECT server_name, unnest(disk_files) AS path FROM polls) f JOIN searched USING (server_name)
WHERE lower(folder_name) = folder AND NOT EXISTS (
    SELECT 1 FROM snapshots s WHERE s.server_name = f.server_name AND lower(physical_name) = lower(path))
"""

SNAPSHOTS_ON_SECONDARIES = f"""
WITH {_SNAPSHOT_FILES_CTES}
SELECT server_name, g.name AS group_name, database_id, file_id, primary_replica, s.name AS snapshot_name,
       physical_name, create_date
FROM snapshots s JOIN targets USING (server_name)
JOIN (SELECT server_name, unnest(availability_groups, recursive := true) FROM polls) g USING (server_name)
WHERE lower(primary_replica) != lower(server_name)
"""

IO_STALLS = f"""
WITH {LATEST_POLLS_CTE}, {DATABASES_CTE}, {_FILES_CTE}
SELECT *, row_number() OVER (
    PARTITION BY server_name ORDER BY avg_io_stall_ms DESC, database_id, file_id)::INT AS position
FROM (SELECT server_name, database_id, file_id, name AS database_name,
             io_stall_read_ms + io_stall_write_ms AS io_stalls, num_of_reads + num_of_writes AS total_io,
             {divide_and_round("io_stall_read_ms", "1 + num_of_reads", 10, 1)} AS avg_read_stall_ms,
             {divide_and_round("io_stall_write_ms", "1 + num_of_writes", 10, 1)} AS avg_write_stall_ms,
             {divide_and_round("io_stalls", "1 + total_io", 10, 1)} AS avg_io_stall_ms
      FROM files LEFT JOIN dbs USING (server_name, database_id))
"""

FAILOVER_READINESS = f"""
WITH {LATEST_POLLS_CTE}, {DATABASES_CTE}, {CONTROL_ROWS_CTE},
replicas AS (
    SELECT s.server_name AS secondary_server, s.g.name AS group_name, min(p.server_name) AS primary_server
    FROM (SELECT server_name, unnest(availability_groups) AS g FROM polls) s
    JOIN polls p ON lower(p.server_name) = lower(s.g.primary_replica) AND lower(p.server_name) != lower(s.server_name)
    GROUP BY ALL),
logins AS (SELECT *, lower(principal_name) AS name FROM security_principals WHERE database_id = 0),
work AS (
    SELECT server_name AS primary_server, sampled_at, count(DISTINCT {SESSION_JOB_ID}) AS jobs,
           count(DISTINCT session_id) FILTER (is_user_process AND open_tran_count > 0) AS sessions
    FROM session_samples GROUP BY server_name, sampled_at
    QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY server_name))
SELECT r.*,
       (SELECT count(*) FROM dbs d WHERE server_name = r.primary_server AND database_id > 4
        AND source_database_id IS NULL AND lower(name) NOT IN (
            SELECT lower(name) FROM dbs WHERE server_name = r.secondary_server)) AS missing_databases,
       (SELECT count(*) FROM logins l WHERE server_name = r.primary_server AND principal_type = 'S' AND name != 'sa'
        AND name NOT LIKE '##%' AND NOT EXISTS (
            FROM logins o WHERE o.server_name = r.secondary_server AND o.name = l.name
            AND o.sid IS NOT DISTINCT FROM l.sid)) AS missing_logins,
       (SELECT count(DISTINCT lower(detail01)) FROM controls WHERE server_name = r.primary_server
        AND lower(subject) = 'ag_job' AND lower(detail01) NOT IN (
            SELECT lower(job_name) FROM agent_jobs WHERE server_name = r.secondary_server)) AS missing_jobs,
       sampled_at AS active_at, coalesce(jobs, 0) AS running_jobs, coalesce(sessions, 0) AS open_sessions
FROM replicas r LEFT JOIN work USING (primary_server)
"""
