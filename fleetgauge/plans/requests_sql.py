"""DuckDB SQL equivalents of the request and task reports."""

from fleetgauge.plans.shared_sql import (
    BATCHES_CTE,
    CPU_RECORDS_CTE,
    DATABASES_CTE,
    LATEST_POLLS_CTE,
    QUERY_STATS_CTE,
    REQUEST_KEY,
    REQUESTS_CTE,
    SAMPLE_KEY,
    SESSION_KEY,
    SESSION_JOB_ID,
    SESSION_TASKS_CTE,
    SESSIONS_CTE,
    TASKS_CTE,
    parse_integer,
    item,
    extract_page_part,
    page_type,
    statement,
)

_IS_PAGE_LATCH = "starts_with(wait_type, 'PAGE') AND contains(wait_type, 'LATCH_')"
_PENDING_IO_CTE = f"""pending AS (
    SELECT {SAMPLE_KEY}, scheduler_id, count(*) AS pending_io_tasks, sum(age)::BIGINT AS pending_io_ms
    FROM (SELECT *, unnest(pending_io_ms) AS age FROM tasks) WHERE scheduler_id IS NOT NULL GROUP BY ALL)"""
_TASK_TOTALS_CTE = f"""sums AS (
    SELECT {REQUEST_KEY}, count(*) AS task_count, sum(physical_io)::BIGINT AS physical_io,
           sum(context_switches)::BIGINT AS context_switches, sum(thread_cpu_ms)::BIGINT AS thread_cpu_ms,
           sum(tempdb.user_alloc + tempdb.internal_alloc)::BIGINT AS taken,
           sum(tempdb.user_dealloc + tempdb.internal_dealloc)::BIGINT AS freed
    FROM tasks GROUP BY ALL)"""
_LABELLED_WAITS_CTES = rf"""{LATEST_POLLS_CTE}, {DATABASES_CTE}, labelled AS (
    SELECT t.*, wait_type || coalesce(CASE
        WHEN {_IS_PAGE_LATCH}
            THEN ':' || coalesce(name, '(null)') || ':' || {extract_page_part(2)} || '(' || {page_type(extract_page_part(3))} || ')'
        WHEN starts_with(wait_type, 'LATCH_') THEN ' [' || regexp_extract(resource, '^[^ ]*') || ']'
        WHEN wait_type = 'CXPACKET' THEN ':' || {parse_integer(item("nodeId"))}
        WHEN wait_type = 'OLEDB' AND regexp_matches(resource, ' \(SPID=\d+\)$')
            THEN '[' || regexp_replace(resource, ' \(SPID=(\d+)\)$', ':\1]') END, '') AS wait_label
    FROM tasks t LEFT JOIN dbs d ON d.server_name = t.server_name AND d.database_id = {extract_page_part(1)}
    WHERE wait_ms > 0 AND wait_type IS NOT NULL)"""

RUNNING_REQUESTS = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, {TASKS_CTE}, {SESSION_TASKS_CTE}, {_PENDING_IO_CTE}, {BATCHES_CTE}, {QUERY_STATS_CTE}, running AS (
    SELECT {REQUEST_KEY}, coalesce(threads, 0) AS threads,
           date_diff('second', date_trunc('second', start_time), date_trunc('second', sampled_at)) AS seconds,
           r.status, wait_type, wait_time, wait_resources, r.database_name, blocking_session_id,
           {statement()} AS statement, module, statement_plan AS query_plan, query_cost, percent_complete,
           scheduler_id, r.cpu_time, r.logical_reads, granted_pages // 128 AS granted_memory_mb,
           coalesce(pending_io_tasks, 0) AS pending_io_tasks, pending_io_ms, login_name, host_name, program_name
    FROM requests r LEFT JOIN batches USING (server_name, sql_handle)
    LEFT JOIN stats USING (server_name, sql_handle, plan_handle, start_offset, end_offset)
    LEFT JOIN session_tasks USING ({SESSION_KEY}) LEFT JOIN pending USING ({SAMPLE_KEY}, scheduler_id)
    JOIN sessions s USING ({SESSION_KEY}) WHERE lower(s.status) = 'running' AND NOT is_collector
)
SELECT {REQUEST_KEY}, row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY wait_type IS NOT DISTINCT FROM 'WAITFOR',
       threads DESC, seconds DESC, session_id, request_id)::INT AS position, * EXCLUDE ({REQUEST_KEY})
FROM running
"""

REQUESTS_BY_CPU = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, {TASKS_CTE}, {_TASK_TOTALS_CTE}, {CPU_RECORDS_CTE}, work AS (
    SELECT r.*, {statement()} AS statement FROM requests r LEFT JOIN cached_batches USING (server_name, sql_handle)
), loads AS (
    SELECT {SAMPLE_KEY}, 100 - idle AS server_cpu, sql_cpu
    FROM (SELECT DISTINCT {SAMPLE_KEY} FROM requests) JOIN cpu USING (server_name) WHERE event_time <= sampled_at
    QUALIFY row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY event_time DESC, event_id DESC) = 1
), programs AS (
    SELECT {SESSION_KEY}, CASE WHEN starts_with(program_name, 'SQLAgent - TSQL') THEN 'SQL Job = ' || job_name
        WHEN starts_with(program_name, 'SQL Server Prof') THEN 'SQL Server Profiler' ELSE program_name END AS program
    FROM (SELECT *, {SESSION_JOB_ID} AS job_id FROM sessions) LEFT JOIN agent_jobs USING (server_name, job_id)
    WHERE NOT is_collector
)
SELECT {REQUEST_KEY},
       row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY cpu_time DESC, session_id, request_id)::INT AS position,
       database_name, wait_type, cpu_time, physical_reads, writes, coalesce(taken, 0) AS tempdb_pages, statement,
       program, (SELECT first(b.statement ORDER BY b.request_id) FROM work b WHERE b.server_name = r.server_name
                 AND b.sampled_at = r.sampled_at AND b.session_id = r.blocking_session_id AND r.blocked
                ) AS blocking_statement, server_cpu, sql_cpu
FROM work r JOIN sums USING ({REQUEST_KEY}) JOIN programs USING ({SESSION_KEY}) LEFT JOIN loads USING ({SAMPLE_KEY})
WHERE lower(status) IN ('running', 'runnable', 'suspended')
"""

_CUMULATIVE_COUNTERS = (
    "logical_reads",
    "physical_reads",
    "writes",
    "physical_io",
    "context_switches",
    "tempdb_allocations",
)
SESSION_DELTAS = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_TASK_TOTALS_CTE}, counters AS (
    SELECT {REQUEST_KEY}, start_time, cpu_time, logical_reads, physical_reads, writes,
           coalesce(physical_io, 0) AS physical_io, coalesce(context_switches, 0) AS context_switches,
           coalesce(thread_cpu_ms, 0) AS thread_cpu, coalesce(taken, 0) AS tempdb_allocations,
           greatest(coalesce(taken - freed, 0), 0) AS tempdb_current
    FROM requests LEFT JOIN sums USING ({REQUEST_KEY})
), intervals AS (
    SELECT *, lag(sampled_at) OVER (PARTITION BY server_name ORDER BY sampled_at) AS previous_at
    FROM (SELECT DISTINCT {SAMPLE_KEY} FROM requests)
)
SELECT b.server_name, b.sampled_at, b.session_id, b.request_id, previous_at,
       CASE WHEN b.thread_cpu - a.thread_cpu > greatest(b.cpu_time - a.cpu_time, 0) THEN b.thread_cpu - a.thread_cpu
            WHEN b.cpu_time >= a.cpu_time THEN b.cpu_time - a.cpu_time END AS cpu_delta,
       {", ".join(f"if(b.{name} >= a.{name}, b.{name} - a.{name}, NULL) AS {name}_delta" for name in _CUMULATIVE_COUNTERS)},
       b.tempdb_current - a.tempdb_current AS tempdb_current_delta
FROM counters b JOIN intervals USING ({SAMPLE_KEY})
LEFT JOIN counters a ON a.server_name = b.server_name AND a.sampled_at = previous_at
    AND a.session_id = b.session_id AND a.request_id = b.request_id AND a.start_time = b.start_time
"""

REQUEST_TOP_WAIT = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_LABELLED_WAITS_CTES}
SELECT {REQUEST_KEY}, task_id, nullif(blocker, 0) AS blocking_session_id, '(' || wait_ms || 'ms)' || wait_label AS wait_info
FROM (SELECT *, coalesce(nullif(blocking_session_id, session_id), 0) AS blocker FROM labelled)
WHERE wait_type != 'CXPACKET'
QUALIFY row_number() OVER (
    PARTITION BY {REQUEST_KEY} ORDER BY starts_with(wait_type, 'LCK_') DESC, wait_ms DESC, blocker DESC, task_id) = 1
"""

TASK_WAIT_LABELS = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_LABELLED_WAITS_CTES}
SELECT server_name, wait_label, count(*) AS waiting_tasks, sum(wait_ms)::BIGINT AS wait_ms FROM labelled GROUP BY ALL
"""

TASK_WAIT_SUMMARY = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_TASK_TOTALS_CTE}, kinds AS (
    SELECT {REQUEST_KEY}, kind, count(*) AS n, min(ms) AS low, sum(ms) // count(*) AS mean, max(ms) AS high
    FROM (SELECT *, if(runnable_ms IS NULL, wait_type, 'RUNNABLE') AS kind, coalesce(runnable_ms, wait_ms) AS ms
          FROM tasks WHERE runnable_ms IS NOT NULL OR (wait_type IS NOT NULL AND wait_ms > 0))
    GROUP BY ALL
), texts AS (
    SELECT {REQUEST_KEY}, string_agg('(' || n || 'x: ' || CASE WHEN low = high THEN low::TEXT
        WHEN n = 2 THEN low || '/' || high ELSE low || '/' || mean || '/' || high END || 'ms)' || kind,
        ', ' ORDER BY starts_with(kind, 'LCK_') DESC, n DESC, kind) AS wait_info
    FROM kinds GROUP BY ALL
)
SELECT {REQUEST_KEY}, task_count AS tasks, physical_io, context_switches, thread_cpu_ms, wait_info
FROM sums LEFT JOIN texts USING ({REQUEST_KEY})
"""

SESSION_WAIT_RESOURCES = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {SESSION_TASKS_CTE}
SELECT {SESSION_KEY}, threads AS thread_count, wait_resources FROM session_tasks WHERE wait_resources IS NOT NULL
"""

PENDING_IO_BY_SCHEDULER = (
    f"WITH {REQUESTS_CTE}, {TASKS_CTE}, {_PENDING_IO_CTE} SELECT * FROM pending"
)

TEMPDB_CONTENTION = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}
SELECT {REQUEST_KEY}, task_id, wait_type, wait_ms, blocking_session_id, resource, page_no,
       if(kind IN ('PFS', 'GAM', 'SGAM'), 'Is ' || kind || ' Page', 'Is Not PFS, GAM, or SGAM page') AS resource_type
FROM (SELECT *, try_cast(regexp_extract(resource, ':([0-9]{{1,18}})$', 1) AS BIGINT) AS page_no,
             {page_type("page_no")} AS kind FROM tasks)
WHERE {_IS_PAGE_LATCH} AND starts_with(resource, '2:')
"""

TEMPDB_USAGE = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, {TASKS_CTE}, {_TASK_TOTALS_CTE}
SELECT {REQUEST_KEY},
       coalesce(if(request_id IS NULL, tempdb.user_alloc + tempdb.internal_alloc, taken), 0) AS tempdb_allocations,
       greatest(tempdb_allocations
           - coalesce(if(request_id IS NULL, tempdb.user_dealloc + tempdb.internal_dealloc, freed), 0), 0)
           AS tempdb_current
FROM sessions LEFT JOIN requests USING ({SESSION_KEY}) LEFT JOIN sums USING ({REQUEST_KEY})
"""

WORKLOAD_BY_CLIENT = f"""
WITH {REQUESTS_CTE}, {SESSIONS_CTE}, {BATCHES_CTE},
running AS (SELECT r.*, module FROM requests r LEFT JOIN batches USING (server_name, sql_handle)),
firsts AS (
    SELECT {SAMPLE_KEY}, session_id AS blocking_session_id, first(module ORDER BY request_id) AS blocker
    FROM running GROUP BY ALL),
runs AS (
    SELECT server_name, max(r.cpu_time) AS cpu, max(r.logical_reads) AS reads, max(r.writes) AS written,
           last(lower(rtrim(login_name, ' ')) ORDER BY sampled_at) AS login_name,
           last(lower(rtrim(host_name, ' ')) ORDER BY sampled_at) AS host_name,
           last(module ORDER BY sampled_at) AS module, count(*) FILTER (blocked) AS held_up,
           list(blocker) FILTER (blocked AND blocker IS NOT NULL) AS blockers
    FROM running r JOIN sessions USING ({SESSION_KEY}) LEFT JOIN firsts USING ({SAMPLE_KEY}, blocking_session_id)
    WHERE is_user_process AND NOT is_collector GROUP BY server_name, session_id, request_id, start_time),
clients AS (
    SELECT server_name, login_name, host_name, module, count(*) AS executions, sum(cpu)::BIGINT AS cpu_time,
           sum(reads)::BIGINT AS logical_reads, sum(written)::BIGINT AS writes,
           sum(held_up)::BIGINT AS blocked_sightings, flatten(list(blockers)) AS blockers
    FROM runs GROUP BY ALL)
SELECT * EXCLUDE (blockers),
       (SELECT name FROM unnest(blockers) b(name) GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS blocker_module,
       cpu_time / nullif(sum(cpu_time) OVER (PARTITION BY server_name), 0) AS cpu_share,
       row_number() OVER (PARTITION BY server_name
           ORDER BY cpu_time DESC, login_name NULLS FIRST, host_name NULLS FIRST, module NULLS FIRST)::INT AS position
FROM clients
"""
