"""DuckDB reference queries for the wait statistics jobs. Running totals use a self-join instead of a window."""

from fleetgauge.plans.shared_sql import SAMPLE_KEY, divide_and_round

_IS_NON_IDLE_WAIT = """wait_type NOT IN ('CLR_SEMAPHORE', 'LAZYWRITER_SLEEP', 'RESOURCE_QUEUE', 'SLEEP_TASK', 'SLEEP_SYSTEMTASK',
    'SQLTRACE_BUFFER_FLUSH', 'WAITFOR', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT')"""
_LATEST_WAITS_CTE = """latest AS (
    SELECT DISTINCT * FROM wait_stats QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY server_name))"""
_DOMINANT_WAITS_CTES = f"""ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY wait_time_ms DESC, wait_type)::INT AS wait_rank,
           sum(wait_time_ms) OVER (PARTITION BY {SAMPLE_KEY}) AS total
    FROM kept
), dominant AS (
    SELECT *, (SELECT coalesce(sum(b.wait_time_ms), 0) FROM ranked b WHERE b.server_name = a.server_name
               AND b.sampled_at = a.sampled_at AND b.wait_rank < a.wait_rank) AS before
    FROM ranked a)"""

WAIT_DELTAS = f"""
WITH waits AS (SELECT DISTINCT * FROM wait_stats), intervals AS (
    SELECT *, lag(sampled_at) OVER (PARTITION BY server_name ORDER BY sampled_at) AS previous_at
    FROM (SELECT DISTINCT {SAMPLE_KEY} FROM waits)
)
SELECT b.server_name, b.sampled_at, b.wait_type, previous_at, a.wait_type IS NULL AS is_new,
       b.waiting_tasks_count - coalesce(a.waiting_tasks_count, 0) AS waiting_tasks_count,
       b.wait_time_ms - coalesce(a.wait_time_ms, 0) AS wait_time_ms,
       b.signal_wait_time_ms - coalesce(a.signal_wait_time_ms, 0) AS signal_wait_time_ms
FROM waits b JOIN intervals USING ({SAMPLE_KEY})
LEFT JOIN waits a ON a.server_name = b.server_name AND a.sampled_at = previous_at AND a.wait_type = b.wait_type
WHERE previous_at IS NOT NULL AND if(a.wait_type IS NULL, b.wait_time_ms > 0,
    b.waiting_tasks_count > a.waiting_tasks_count AND b.wait_time_ms > a.wait_time_ms)
"""

WAIT_SAMPLE_REPORT = f"""
WITH kept AS (SELECT * FROM ({WAIT_DELTAS}) WHERE {_IS_NON_IDLE_WAIT}), {_DOMINANT_WAITS_CTES}
SELECT {SAMPLE_KEY}, wait_type, previous_at, wait_rank,
       {divide_and_round("wait_time_ms", "1000", 16, 2)} AS wait_s,
       {divide_and_round("wait_time_ms - signal_wait_time_ms", "1000", 16, 2)} AS resource_s,
       {divide_and_round("signal_wait_time_ms", "1000", 16, 2)} AS signal_s,
       waiting_tasks_count AS wait_count,
       {divide_and_round("100 * wait_time_ms", "total", 5, 2)} AS percentage,
       {divide_and_round("wait_time_ms", "1000 * waiting_tasks_count", 16, 4)} AS avg_wait_s,
       {divide_and_round("wait_time_ms - signal_wait_time_ms", "1000 * waiting_tasks_count", 16, 4)} AS avg_resource_s,
       {divide_and_round("signal_wait_time_ms", "1000 * waiting_tasks_count", 16, 4)} AS avg_signal_s
FROM dominant WHERE before * 100 < total * 95
"""

CPU_PRESSURE_REPORT = f"""
WITH {_LATEST_WAITS_CTE}, kept AS (SELECT * FROM latest WHERE {_IS_NON_IDLE_WAIT} AND wait_time_ms > 0), {_DOMINANT_WAITS_CTES}
SELECT server_name, wait_type, sampled_at,
       {divide_and_round("wait_time_ms", "1000", 12, 2)} AS wait_time_s,
       {divide_and_round("100 * wait_time_ms", "total", 12, 2)} AS pct,
       {divide_and_round("100 * (before + wait_time_ms)", "total", 12, 2)} AS running_pct,
       wait_type = 'SOS_SCHEDULER_YIELD' AS is_cpu_wait
FROM dominant WHERE before * 100 < total * 95
"""

TOP_WAITS = f"""
WITH {_LATEST_WAITS_CTE}
SELECT server_name, wait_type, sampled_at,
       row_number() OVER (PARTITION BY server_name ORDER BY wait_time_ms DESC, wait_type)::INT AS position,
       waiting_tasks_count, wait_time_ms, max_wait_time_ms, signal_wait_time_ms
FROM latest
"""
