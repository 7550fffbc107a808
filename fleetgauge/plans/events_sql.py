"""DuckDB SQL equivalents of the event jobs that do not require a full XML parser."""

from fleetgauge.plans.shared_sql import (
    CPU_RECORDS_CTE,
    EVENT_UTC,
    REQUESTS_CTE,
    JOB_RUNS_CTE,
    parse_integer,
    xml_attribute,
    xml_text,
)

DEADLOCK_REPORTS_CTE = f"""reports AS (
    SELECT DISTINCT *, {EVENT_UTC} AS event_utc FROM event_records
    WHERE object_name = 'xml_deadlock_report' AND event_utc IS NOT NULL)"""

EVENT_FILE_PATTERNS = r"""
SELECT server_name, regexp_replace(lower(file_name), '(_\d+_\d+)?\.xel$', '*.xel') AS pattern,
       count(DISTINCT lower(file_name)) AS files, count(DISTINCT event_id) AS records,
       max(collected_at) AS last_collected
FROM event_records WHERE file_name ILIKE '%.xel' GROUP BY ALL
"""

CPU_UTILIZATION_HISTORY = f"""
WITH {CPU_RECORDS_CTE}
SELECT server_name, record_id, event_time, sql_cpu, idle, 100 - idle - sql_cpu AS other_cpu, 100 - idle AS total_cpu,
       row_number() OVER (PARTITION BY server_name ORDER BY event_time DESC, record_id DESC) = 1 AS is_newest
FROM cpu
"""

SERVER_HEALTH_HOURLY = f"""
WITH {REQUESTS_CTE}, {CPU_RECORDS_CTE}, {DEADLOCK_REPORTS_CTE}, {JOB_RUNS_CTE}
SELECT server_name, hour_start, coalesce(seen, 0) AS requests, coalesce(waiting, 0) AS blocked_requests, avg_cpu,
       coalesce(reported, 0) AS deadlock_reports, coalesce(failed, 0) AS failed_runs
FROM (SELECT server_name, date_trunc('hour', sampled_at) AS hour_start, count(*) AS seen,
             count(*) FILTER (blocked) AS waiting FROM requests GROUP BY ALL)
FULL JOIN (SELECT server_name, date_trunc('hour', event_time) AS hour_start, avg(100 - idle) AS avg_cpu
           FROM cpu GROUP BY ALL) USING (server_name, hour_start)
FULL JOIN (SELECT server_name, date_trunc('hour', event_utc + to_hours(utc_offset_hours)) AS hour_start,
                  count(*) AS reported FROM reports GROUP BY ALL) USING (server_name, hour_start)
FULL JOIN (SELECT server_name, date_trunc('hour', started) AS hour_start, count(*) AS failed
           FROM runs WHERE run_status = 0 GROUP BY ALL) USING (server_name, hour_start)
"""


def _unnest_matches(xml_column: str, pattern: str, alias: str) -> str:
    matches_expr = f"regexp_extract_all({xml_column}, '(?s){pattern}')"
    return f"unnest({matches_expr}) AS {alias}, generate_subscripts({matches_expr}, 1)::INT AS {alias}_no"


EVENT_FIELDS = f"""
WITH events AS (
    SELECT DISTINCT *, {EVENT_UTC} AS event_utc FROM event_records WHERE file_name IS NOT NULL AND event_utc IS NOT NULL
)
SELECT event_id, field_no, server_name, event_utc, object_name AS event_name, {xml_attribute("field", "name")} AS name,
       {xml_text("field", "value")} AS value, {xml_text("field", "text")} AS text
FROM (SELECT *, {_unnest_matches("event_data", "<data[ >].*?</data>", "field")} FROM events)
"""

DEADLOCK_PARTICIPANTS = f"""
WITH {DEADLOCK_REPORTS_CTE}, deadlocks AS (
    SELECT *, {_unnest_matches("event_data", "<deadlock>.*?</deadlock>", "deadlock")} FROM reports
), processes AS (
    SELECT event_id, deadlock_no, {xml_attribute("process", "id")} AS process_id,
           arg_min(process, process_no) AS process
    FROM (SELECT *, {_unnest_matches("deadlock", "<process .*?</process>", "process")} FROM deadlocks) GROUP BY ALL
), resources AS (
    SELECT *, {_unnest_matches("deadlock", "<[A-Za-z]+( [^>]*)?><owner-list.*?waiter-list/?></[A-Za-z]+>", "resource")}
    FROM deadlocks
), entries AS (
    SELECT *, {xml_attribute("entry", "id")} AS process_id
    FROM (SELECT *, 'owner' AS role, {_unnest_matches("resource", "<owner[ /][^>]*>", "entry")} FROM resources
          UNION ALL SELECT *, 'waiter', {_unnest_matches("resource", "<waiter[ /][^>]*>", "entry")} FROM resources)
)
SELECT event_id, deadlock_no, resource_no, role, entry_no, server_name, event_utc,
       regexp_extract(resource, '[A-Za-z]+') AS resource_kind, {xml_attribute("resource", "objectname")} AS object_name,
       process_id, {parse_integer(xml_attribute("process", "spid"))} AS session_id,
       {parse_integer(xml_attribute("process", "waittime"))} AS wait_ms,
       {xml_attribute("process", "loginname")} AS login_name, {xml_text("process", "inputbuf")} AS input_buffer,
       coalesce(contains(deadlock, '<victimProcess id="' || process_id || '"'), false) AS is_victim
FROM entries LEFT JOIN processes USING (event_id, deadlock_no, process_id)
"""
