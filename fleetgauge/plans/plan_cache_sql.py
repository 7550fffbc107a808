"""DuckDB SQL equivalents of the plan cache reports."""

from fleetgauge.plans.shared_sql import (
    BATCHES_CTE,
    QUERY_STATS_CTE,
    REQUEST_KEY,
    REQUESTS_CTE,
    sanitize_control_chars,
    divide_and_round,
    statement,
    xml_attribute,
)

_CACHE_ENTRY_KEY = "server_name, sql_handle, plan_handle, start_offset, end_offset"
_PLANS_CTE = "plans AS (SELECT server_name, sql_handle, p.* FROM (SELECT *, unnest(plans) AS p FROM cached_batches))"

TOP_QUERIES = f"""
WITH {BATCHES_CTE}, {QUERY_STATS_CTE}, {_PLANS_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY total_worker_time DESC, {_CACHE_ENTRY_KEY}) AS by_cpu,
           row_number() OVER (PARTITION BY server_name ORDER BY total_logical_reads DESC, {_CACHE_ENTRY_KEY}) AS by_reads
    FROM stats
)
SELECT {_CACHE_ENTRY_KEY}, if(by_cpu <= 10, by_cpu, NULL)::INT AS cpu_rank, if(by_reads <= 10, by_reads, NULL)::INT AS reads_rank,
       database_name, module, {statement()} AS statement, query_plan, execution_count AS executions,
       total_logical_reads AS total_reads, total_worker_time AS total_cpu, total_elapsed_time // 1000000 AS duration_s,
       total_reads // executions AS avg_reads, total_cpu // executions AS avg_cpu,
       duration_s // executions AS avg_duration_s
FROM ranked JOIN batches USING (server_name, sql_handle) LEFT JOIN plans USING (server_name, sql_handle, plan_handle)
WHERE least(by_cpu, by_reads) <= 10
"""

CACHED_STATEMENT_SEARCH = f"""
WITH {BATCHES_CTE}, {QUERY_STATS_CTE}, {_PLANS_CTE}
SELECT {_CACHE_ENTRY_KEY}, {statement()} AS statement, batch_text, query_plan, database_name, module, recompiles,
       execution_count, total_logical_reads, total_logical_writes,
       total_elapsed_time - total_worker_time AS total_wait_time,
       total_worker_time // 1000 AS total_cpu_ms, last_elapsed_time // 1000 AS last_duration_ms,
       {divide_and_round("total_worker_time", "1000 * execution_count", 19, 4)} AS avg_cpu_ms,
       {divide_and_round("total_elapsed_time", "1000 * execution_count", 19, 4)} AS avg_duration_ms,
       {divide_and_round("total_logical_reads + total_logical_writes", "execution_count", 19, 4)} AS avg_io,
       creation_time, last_execution_time
FROM stats JOIN batches USING (server_name, sql_handle) LEFT JOIN plans USING (server_name, sql_handle, plan_handle)
WHERE NOT encrypted AND contains(lower(statement), 'select top(1) [')
"""

REQUEST_PLANS = f"""
WITH {REQUESTS_CTE}, {QUERY_STATS_CTE}, {_PLANS_CTE}
SELECT {REQUEST_KEY}, CASE WHEN statement_plan IS NOT NULL THEN 'statement' WHEN query_plan IS NOT NULL THEN 'batch'
                       ELSE 'missing' END AS plan_status,
       statement_plan, query_plan, date_sub('millisecond', start_time, sampled_at) AS elapsed_ms,
       total_elapsed_time // execution_count // 1000 AS avg_elapsed_ms, elapsed_ms > avg_elapsed_ms AS is_overrunning
FROM requests LEFT JOIN stats USING ({_CACHE_ENTRY_KEY}) LEFT JOIN plans USING (server_name, sql_handle, plan_handle)
WHERE sql_handle IS NOT NULL
"""

_GUARDED_TEXT_EXPR = f"""CASE text_class WHEN 'statement' THEN {statement("first", "last")}
    WHEN 'whole' THEN trim(batch_text, ' ') ELSE batch_text END"""
SAMPLED_STATEMENT_TEXTS = f"""
WITH {REQUESTS_CTE}, classed AS (
    SELECT server_name, sampled_at, batch_text,
           coalesce(start_offset, 0) AS first, coalesce(nullif(end_offset, 0), -1) AS last,
           CASE WHEN length(batch_text) < last // 2 + 1 THEN 'stale' WHEN first <= 0 THEN 'whole'
                WHEN regexp_full_match(substr(batch_text, first // 2, 2), '[a-zA-Z0-9]{{2}}') THEN 'mid_word'
                ELSE 'statement' END AS text_class
    FROM requests JOIN cached_batches USING (server_name, sql_handle) WHERE batch_text IS NOT NULL
)
SELECT server_name, text_class, {sanitize_control_chars(_GUARDED_TEXT_EXPR)} AS sql_text, count(*) AS sightings, max(sampled_at) AS last_seen
FROM classed GROUP BY ALL
"""

_STATEMENT_KEY = "server_name, sql_handle, start_offset, end_offset"
PLAN_REGRESSIONS = f"""
WITH {BATCHES_CTE}, {QUERY_STATS_CTE}, costed AS (
    SELECT *, total_worker_time // execution_count AS cost FROM stats WHERE creation_time IS NOT NULL
), newest AS (
    SELECT * FROM costed QUALIFY row_number() OVER (PARTITION BY {_STATEMENT_KEY} ORDER BY creation_time DESC, plan_handle) = 1
), pairs AS (
    SELECT {_STATEMENT_KEY}, n.plan_handle, n.cost AS avg_cpu, n.execution_count AS executions, n.statement_plan,
           e.plan_handle AS earlier_plan_handle, e.cost AS earlier_avg_cpu, e.execution_count AS earlier_executions,
           e.statement_plan AS earlier_statement_plan, (n.cost - e.cost) * n.execution_count AS excess_cpu
    FROM newest n JOIN costed e USING ({_STATEMENT_KEY}) WHERE e.creation_time < n.creation_time
    QUALIFY row_number() OVER (PARTITION BY {_STATEMENT_KEY} ORDER BY e.cost, e.plan_handle) = 1
)
SELECT {_STATEMENT_KEY}, database_name, module, {statement()} AS statement, pairs.* EXCLUDE ({_STATEMENT_KEY}),
       row_number() OVER (PARTITION BY server_name ORDER BY excess_cpu DESC, {_STATEMENT_KEY})::INT AS position
FROM pairs JOIN batches USING (server_name, sql_handle) WHERE avg_cpu > 2 * earlier_avg_cpu
"""

PLAN_OPERATORS = f"""
WITH {QUERY_STATS_CTE}, uses AS (
    SELECT DISTINCT {_CACHE_ENTRY_KEY}, execution_count, total_worker_time,
           {xml_attribute("step", "table")} AS table_name, {xml_attribute("step", "op")} AS operator
    FROM (SELECT *, unnest(regexp_extract_all(statement_plan, '<RelOp [^>]*>')) AS step FROM stats)
)
SELECT table_name, operator, count(*) AS entries, sum(execution_count)::BIGINT AS executions,
       sum(total_worker_time)::BIGINT AS total_cpu
FROM uses GROUP BY ALL
"""
