"""DuckDB reference queries for the session activity report's common option presets."""

from fleetgauge.plans.shared_sql import (
    CHAINS_CTE,
    QUERY_STATS_CTE,
    REQUEST_KEY,
    REQUESTS_CTE,
    SAMPLE_KEY,
    SESSION_KEY,
    SESSIONS_CTE,
    TRANSACTIONS_CTE,
    statement,
)


def _filtered_sessions_ctes(condition: str) -> str:
    return f"""{SESSIONS_CTE}, {REQUESTS_CTE}, added AS (
        SELECT {SESSION_KEY}, [session_id] AS visited FROM sessions
        WHERE is_user_process AND NOT is_collector AND ({condition})
        UNION
        SELECT {SAMPLE_KEY}, s.session_id, list_append(visited, s.session_id)
        FROM added a JOIN requests r USING ({SESSION_KEY}) JOIN sessions s USING ({SAMPLE_KEY})
        WHERE r.blocked AND s.session_id = r.blocking_session_id AND NOT list_contains(visited, s.session_id)
    ), shown AS (
        SELECT * FROM sessions
        JOIN (SELECT {SESSION_KEY}, min(len(visited) - 1)::INT AS distance FROM added GROUP BY ALL) USING ({SESSION_KEY}))"""


_DEFAULT_SESSIONS_CTES = _filtered_sessions_ctes(
    "lower(status) != 'sleeping' OR open_tran_count > 0"
)


def _request_or_session_column(column: str) -> str:
    return f"if(request_id IS NULL, s.{column}, r.{column})"


def _pad_to_max_width(column: str) -> str:
    formatted = f"format('{{:,}}', {column})"
    return f"lpad({formatted}, max(length({formatted})) OVER (PARTITION BY {SAMPLE_KEY})::INT, ' ')"


SESSION_ACTIVITY_REPORT = f"""
WITH RECURSIVE {_DEFAULT_SESSIONS_CTES}
SELECT s.server_name, sampled_at, session_id, request_id, lower({_request_or_session_column("status")}) AS status,
       {_request_or_session_column("database_name")} AS database_name,
       coalesce(r.start_time, nullif(last_request_end_time, TIMESTAMP '1900-01-01'), login_time) AS start_time,
       date_sub('millisecond', coalesce(r.start_time, nullif(last_request_end_time, TIMESTAMP '1900-01-01'),
                                        login_time), sampled_at) AS elapsed_ms,
       if(request_id IS NULL, batch_text, {statement()}) AS sql_text, wait_type,
       if(blocked, blocking_session_id, NULL) AS blocking_session_id,
       {_request_or_session_column("cpu_time")} AS cpu_time, {_request_or_session_column("logical_reads")} AS logical_reads,
       {_request_or_session_column("physical_reads")} AS physical_reads, {_request_or_session_column("writes")} AS writes,
       memory_pages + coalesce(granted_pages, 0) AS used_memory, nullif(percent_complete, 0) AS percent_complete,
       open_tran_count, rtrim(login_name, ' ') AS login_name, rtrim(host_name, ' ') AS host_name,
       rtrim(program_name, ' ') AS program_name
FROM shown s LEFT JOIN requests r USING ({SESSION_KEY})
LEFT JOIN cached_batches b ON b.server_name = s.server_name AND b.sql_handle = {_request_or_session_column("sql_handle")}
"""

SESSION_ACTIVITY_PRESET = f"""
WITH RECURSIVE {_DEFAULT_SESSIONS_CTES}, {CHAINS_CTE}, {QUERY_STATS_CTE}, {TRANSACTIONS_CTE}, starts AS (
    SELECT {SESSION_KEY}, max(begun) AS tran_start_time
    FROM (SELECT {SESSION_KEY}, database_id, min(begin_time) AS begun FROM transactions
          WHERE database_id < 32767 AND begin_time <= sampled_at GROUP BY ALL)
    GROUP BY ALL
), leaders AS (SELECT {SAMPLE_KEY}, holder AS session_id, count(DISTINCT waiter) AS behind FROM chains GROUP BY ALL
), activity AS (
    SELECT {REQUEST_KEY}, {_request_or_session_column("sql_handle")} AS sql_handle, plan_handle, start_offset, end_offset,
           if(start_time != last_request_start_time, NULL, input_buffer) AS sql_command
    FROM shown s LEFT JOIN requests r USING ({SESSION_KEY})
)
SELECT {REQUEST_KEY}, batch_text AS sql_text, statement_plan AS query_plan,
       total_elapsed_time // execution_count // 1000 AS avg_elapsed_ms, sql_command, tran_start_time,
       coalesce(behind, 0) AS blocked_session_count
FROM activity LEFT JOIN cached_batches USING (server_name, sql_handle)
LEFT JOIN stats USING (server_name, sql_handle, plan_handle, start_offset, end_offset)
LEFT JOIN starts USING ({SESSION_KEY}) LEFT JOIN leaders USING ({SESSION_KEY})
"""

SESSION_ACTIVITY_FORMATTED = f"""
WITH {SESSIONS_CTE}, {REQUESTS_CTE}, activity AS (
    SELECT r.*, greatest(date_sub('millisecond', start_time, sampled_at), 0) AS ms, (ms // 86400000)::TEXT AS days
    FROM requests r JOIN sessions USING ({SESSION_KEY}) WHERE is_user_process AND NOT is_collector
)
SELECT {REQUEST_KEY},
       lpad(days, greatest(max(length(days)) OVER (PARTITION BY {SAMPLE_KEY}), 2)::INT, '0')
           || strftime(make_timestamp(ms * 1000), ' %H:%M:%S.%g') AS duration,
       {_pad_to_max_width("logical_reads")} AS logical_reads, {_pad_to_max_width("physical_reads")} AS physical_reads,
       {_pad_to_max_width("cpu_time")} AS cpu_time,
       row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY a.cpu_time DESC, start_time, session_id, request_id)::INT
           AS position,
       dense_rank() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY session_id)::INT AS session_number
FROM activity a
"""

_ACTIVE_SERVICES_PREDICATE = "lower(status) != 'sleeping' AND login_name ILIKE 'svc%' AND program_name NOT ILIKE 'report%'"
FILTERED_SESSIONS_WITH_BLOCKERS = f"""
WITH RECURSIVE {_filtered_sessions_ctes(_ACTIVE_SERVICES_PREDICATE)}
SELECT {SESSION_KEY}, distance, rtrim(login_name, ' ') AS login_name FROM shown
"""
