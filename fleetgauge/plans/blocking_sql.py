"""DuckDB SQL equivalents of the blocking jobs. Graph queries enumerate every blocking chain."""

from fleetgauge.plans.shared_sql import (
    BATCHES_CTE,
    CHAINS_CTE,
    PARTITIONS_CTE,
    IS_REPORTABLE_RESOURCE,
    REQUEST_KEY,
    REQUESTS_CTE,
    SAMPLE_KEY,
    SESSION_KEY,
    SESSION_JOB_ID,
    SESSION_TASKS_CTE,
    SESSIONS_CTE,
    TASKS_CTE,
    TRANSACTIONS_CTE,
    parse_integer,
    item,
    extract_page_part,
    statement,
)

HISTORY_CTES = f"""{SESSIONS_CTE}, {REQUESTS_CTE}, {TASKS_CTE}, {SESSION_TASKS_CTE}, {TRANSACTIONS_CTE}, history AS (
    SELECT {REQUEST_KEY}, true AS has_request, r.database_name, blocking_session_id, object_id,
           left({statement()}, 8000) AS statement, wait_resources, wait_type, wait_time, start_time,
           r.cpu_time, r.physical_reads, r.writes, coalesce(threads, 0) AS thread_count,
           login_name, host_name, program_name, r.sql_handle, first_resource, blocked
    FROM requests r JOIN cached_batches USING (server_name, sql_handle) JOIN sessions USING ({SESSION_KEY})
    LEFT JOIN session_tasks USING ({SESSION_KEY})
    WHERE blocking_session_id > 0 OR EXISTS (
        SELECT 1 FROM requests w WHERE w.server_name = r.server_name AND w.sampled_at = r.sampled_at
        AND w.blocking_session_id = r.session_id AND w.blocking_session_id > 0)
    UNION ALL BY NAME
    SELECT {SESSION_KEY}, false AS has_request, t.database_name, begin_time AS start_time, cpu_time, physical_reads, writes,
           1 AS thread_count, login_name, host_name, program_name, false AS blocked
    FROM transactions t JOIN sessions USING ({SESSION_KEY}) ANTI JOIN requests USING ({SESSION_KEY})
    WHERE begin_time IS NOT NULL AND t.database_id != 32767)"""

_BLOCKING_TREE_CTES = f"""{HISTORY_CTES}, {BATCHES_CTE}, taken AS (
    SELECT h.*, module FROM history h LEFT JOIN batches USING (server_name, sql_handle)
    QUALIFY row_number() OVER (PARTITION BY {SESSION_KEY} ORDER BY request_id, h.database_name NULLS LAST) = 1
), trees AS (
    SELECT {SESSION_KEY}, session_id AS root_session_id, 0 AS depth,
           database_name AS root_database, module AS root_module, statement AS root_statement
    FROM taken WHERE NOT blocked
    UNION ALL
    SELECT {SAMPLE_KEY}, b.session_id, root_session_id, depth + 1, root_database, root_module, root_statement
    FROM trees a JOIN taken b USING ({SAMPLE_KEY}) WHERE b.blocked AND b.blocking_session_id = a.session_id)"""

_RESOURCE_IDS_CTE = f"""ids AS (
    SELECT DISTINCT server_name, resource,
           coalesce({parse_integer(item("dbid"))}, {extract_page_part(1)}) AS database_id,
           {parse_integer(item("objid"))} AS object_id, {parse_integer(item("hobtid"))} AS hobt_id,
           coalesce({parse_integer(item("fileid"))}, {extract_page_part(2)}) AS file_id,
           coalesce({parse_integer(item("pageid"))}, {extract_page_part(3)}) AS page_no,
           CASE WHEN starts_with(resource, 'metadatalock ') THEN {item("subresource")} END AS metadata_resource
    FROM tasks WHERE {IS_REPORTABLE_RESOURCE})"""


def _min_object_subquery(
    table: str, condition: str, value_expr: str = "schema_name || '.' || object_name"
) -> str:
    return f"""(SELECT arg_min({value_expr}, o.object_id) FROM {table} o
        WHERE o.server_name = i.server_name AND o.database_id = i.database_id AND {condition})"""


_RESOURCE_NAMES_CTES = f"""{_RESOURCE_IDS_CTE}, {PARTITIONS_CTE}, names AS (
    SELECT server_name, resource, database_id, coalesce(
        {_min_object_subquery("catalog_objects", "o.object_id = i.object_id")},
        {_min_object_subquery("parts", "o.hobt_id = i.hobt_id")},
        {_min_object_subquery("parts", "o.file_id = i.file_id AND i.page_no BETWEEN first_page AND last_page")},
        '[' || metadata_resource || ']', if(database_id = 2, '[tempdb object]', '[N/A]')) AS resource_name
    FROM ids i)"""

_BLOCKERS_CTE = f"""blockers AS (
    SELECT {SAMPLE_KEY}, blocking_session_id AS session_id, count(DISTINCT r.session_id) AS direct_count
    FROM requests r WHERE blocked GROUP BY ALL)"""
_CLIENT_COLUMNS = """rtrim(login_name, ' ') AS login_name, rtrim(nt_username, ' ') AS nt_username,
    rtrim(host_name, ' ') AS host_name, rtrim(program_name, ' ') AS program_name"""

BLOCKING_CHAINS = f"""
WITH RECURSIVE {_BLOCKING_TREE_CTES}
SELECT {SESSION_KEY}, blocking_session_id, root_session_id, depth, root_database, root_module, root_statement,
       statement, wait_time
FROM trees JOIN taken USING ({SESSION_KEY}) WHERE depth > 0
"""

BLOCKING_REPORT = f"""
WITH RECURSIVE {_BLOCKING_TREE_CTES}, {_RESOURCE_NAMES_CTES}, totals AS (
    SELECT server_name, root_database AS database_name, coalesce(root_module, '') AS blocker_module,
           root_statement AS blocker_statement, coalesce(module, '') AS blocked_module, statement AS blocked_statement,
           count(*) AS blocks, sum(wait_time)::BIGINT AS wait_time, min(first_resource) AS resource
    FROM trees JOIN taken USING ({SESSION_KEY}) WHERE depth > 0 AND wait_resources IS NOT NULL GROUP BY ALL
)
SELECT totals.* EXCLUDE (resource), resource_name AS blocked_resource, row_number() OVER (
    PARTITION BY server_name ORDER BY blocks DESC, wait_time DESC, database_name NULLS FIRST,
    blocker_module, blocker_statement NULLS FIRST, blocked_module, blocked_statement NULLS FIRST)::INT AS block_rank
FROM totals JOIN names USING (server_name, resource)
"""

ROOT_BLOCKERS = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, heads AS (
    SELECT {SAMPLE_KEY}, blocking_session_id AS session_id FROM requests WHERE blocking_session_id != 0
    EXCEPT SELECT {SESSION_KEY} FROM requests WHERE blocking_session_id != 0
), work AS (SELECT r.*, batch_text FROM requests r LEFT JOIN cached_batches USING (server_name, sql_handle))
SELECT {REQUEST_KEY}, r.status AS request_status, login_time, login_name, host_name,
       coalesce(start_time, last_request_start_time) AS request_start,
       if(last_request_end_time < last_request_start_time, NULL, last_request_end_time) AS request_end,
       {statement()} AS statement,
       'Blocking session ' || CASE
           WHEN request_id IS NULL THEN 'does not have an open request and may be due to an uncommitted transaction.'
           WHEN wait_type IS NOT NULL THEN 'is currently experiencing a ' || wait_type || ' wait.'
           WHEN lower(r.status) = 'runnable' THEN 'is currently waiting for CPU time.'
           WHEN lower(r.status) = 'suspended' THEN 'has been suspended by the scheduler.'
           ELSE 'is currently in a ' || r.status || ' status.' END AS note
FROM heads JOIN sessions USING ({SESSION_KEY}) LEFT JOIN work r USING ({SESSION_KEY})
"""

BLOCKED_SESSION_COUNTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {CHAINS_CTE}
SELECT {SAMPLE_KEY}, holder AS session_id, count(*)::DECIMAL(38, 0) AS path_count,
       count(DISTINCT waiter) AS session_count, count(DISTINCT waiter) FILTER (len(visited) = 2) AS direct_count
FROM chains GROUP BY ALL
"""

BLOCKING_CYCLES = f"""
WITH RECURSIVE {REQUESTS_CTE}, {CHAINS_CTE}
SELECT {SAMPLE_KEY}, waiter AS session_id, least(waiter, min(holder)) AS cycle_id, count(*) + 1 AS cycle_size
FROM (SELECT {SAMPLE_KEY}, waiter, holder FROM chains INTERSECT SELECT {SAMPLE_KEY}, holder, waiter FROM chains)
GROUP BY {SAMPLE_KEY}, waiter
"""

BLOCKING_BY_AGENT_JOB = f"""
WITH RECURSIVE {SESSIONS_CTE}, {REQUESTS_CTE}, {CHAINS_CTE}, per_sample AS (
    SELECT {SAMPLE_KEY}, {SESSION_JOB_ID} AS job_id, count(DISTINCT waiter) AS victims
    FROM chains JOIN sessions USING ({SAMPLE_KEY}) WHERE session_id = holder GROUP BY ALL
)
SELECT server_name, job_id, job_name, count(*) AS samples, sum(victims)::BIGINT AS victim_sightings,
       max(victims) AS peak_victims, min(sampled_at) AS first_seen, max(sampled_at) AS last_seen
FROM per_sample JOIN agent_jobs USING (server_name, job_id) GROUP BY ALL
"""

BLOCKER_COMMAND_COUNTS = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, {_BLOCKERS_CTE}
SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY episodes DESC, command)::INT AS position
FROM (SELECT server_name, left(input_buffer, 255) AS command, count(input_buffer) AS episodes
      FROM sessions JOIN blockers USING ({SESSION_KEY}) GROUP BY ALL)
"""

BLOCKER_LOCK_COUNTS = f"""
WITH {REQUESTS_CTE}, {_BLOCKERS_CTE}
SELECT {SESSION_KEY}, database_id, entity_id, resource_type, count(*) AS number_locks
FROM (SELECT DISTINCT * FROM lock_samples) JOIN blockers USING ({SESSION_KEY}) GROUP BY ALL
"""

BLOCKER_LOG = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, {_BLOCKERS_CTE}
SELECT {SESSION_KEY}, {_CLIENT_COLUMNS}, rtrim(status, ' ') AS status, rtrim(cmd, ' ') AS cmd, database_id, cpu_time,
       physical_reads + writes AS physical_io, login_time, last_request_start_time AS last_batch,
       date_sub('second', last_request_start_time, sampled_at) AS runtime_seconds, input_buffer AS command, direct_count
FROM sessions JOIN blockers USING ({SESSION_KEY})
"""

BLOCKED_LOG = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}
SELECT {REQUEST_KEY}, blocking_session_id, r.database_name, wait_type,
       date_sub('millisecond', start_time, sampled_at) AS runtime_ms, {_CLIENT_COLUMNS}, login_time,
       last_request_start_time AS last_batch, input_buffer AS command
FROM requests r LEFT JOIN sessions USING ({SESSION_KEY}) WHERE blocked
"""

BLOCKED_RESOURCES = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_RESOURCE_NAMES_CTES}
SELECT server_name, database_id, resource_name, count(*) AS waiting_tasks, count(DISTINCT sampled_at) AS samples,
       sum(coalesce(wait_ms, 0))::BIGINT AS wait_ms
FROM tasks JOIN names USING (server_name, resource) WHERE blocked GROUP BY ALL
"""

BLOCKED_RESOURCE_IDS = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {_RESOURCE_IDS_CTE}
SELECT ids.* EXCLUDE (resource), count(*) AS waiting_tasks, sum(coalesce(wait_ms, 0))::BIGINT AS wait_ms
FROM ids JOIN tasks USING (server_name, resource) WHERE blocked GROUP BY ALL
"""

LOCK_WAIT_DETAILS = f"""
WITH {REQUESTS_CTE}, {TASKS_CTE}, {PARTITIONS_CTE}, waits AS (
    SELECT {REQUEST_KEY}, task_id, nullif(regexp_extract(resource, '^[^ ]*'), '') AS lock_type,
           {parse_integer(item("dbid"))} AS database_id,
           CASE WHEN lock_type = 'objectlock' THEN {parse_integer(item("objid"))} END AS object_id,
           CASE WHEN lock_type = 'filelock' THEN {parse_integer(item("fileid"))} END AS file_id,
           CASE WHEN lock_type IN ('pagelock', 'extentlock', 'ridlock') THEN {parse_integer(item("associatedObjectId"))}
                WHEN lock_type IN ('keylock', 'hobtlock', 'allocunitlock') THEN {parse_integer(item("hobtid"))}
                END AS hobt_id,
           CASE WHEN lock_type = 'applicationlock' THEN {item("hash")} END AS applock_hash,
           CASE WHEN lock_type = 'metadatalock' THEN {item("subresource")} END AS metadata_resource
    FROM tasks WHERE blocked AND starts_with(wait_type, 'LCK_') AND blocking_session_id = request_blocker
)
SELECT * EXCLUDE (names), names[1] AS schema_name, names[2] AS object_name
FROM (SELECT *, coalesce(
          {_min_object_subquery("catalog_objects", "o.object_id = i.object_id", "[schema_name, object_name]")},
          {_min_object_subquery("parts", "o.hobt_id = i.hobt_id", "[schema_name, object_name]")}) AS names
      FROM waits i)
"""
