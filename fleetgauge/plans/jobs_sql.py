"""DuckDB SQL equivalents of the scheduled job reports."""

from fleetgauge.plans.shared_sql import (
    CONTROL_ROWS_CTE,
    LATEST_POLLS_CTE,
    JOB_RUNS_CTE,
    SESSION_KEY,
    SESSION_JOB_ID,
    SESSION_STEP_ID,
    sanitize_control_chars,
    divide_and_round,
)

_MEAN_SECONDS = divide_and_round("sum(seconds)", "count(*)", 18, 2)
_WEEKDAY_NAMES = (
    "['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']"
)


def _format_hhmmss(column: str) -> str:
    return f"printf('%02d:%02d:%02d', {column} // 10000, {column} // 100 % 100, {column} % 100)"


JOB_SCHEDULE_REPORT = f"""
WITH {JOB_RUNS_CTE}
SELECT server_name, job_id, s.schedule_id, job_name, category, owner_name, description,
       if(j.enabled = 1, 'Yes', 'No') AS enabled, if(s.enabled = 1, 'Yes', 'No') AS scheduled,
       CASE s.freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
           WHEN 32 THEN 'Monthly relative' WHEN 64 THEN 'When SQL Server Agent starts'
           WHEN 128 THEN 'Start whenever the CPU(s) become idle' ELSE '' END AS occurs,
       if(s.next_run_date = 0, TIMESTAMP '1900-01-01',
          try_strptime(printf('%08d%06d', s.next_run_date, s.next_run_time), '%Y%m%d%H%M%S')) AS next_run,
       avg_duration_s
FROM (SELECT *, unnest(if(len(schedules) > 0, schedules, [NULL])) AS s FROM agent_jobs WHERE category IS NOT NULL) j
LEFT JOIN (SELECT server_name, job_id, {_MEAN_SECONDS} AS avg_duration_s FROM runs GROUP BY ALL)
    USING (server_name, job_id)
"""

SCHEDULE_DESCRIPTIONS = f"""
SELECT server_name, job_id, schedule_id,
       CASE freq_type WHEN 1 THEN 'O' WHEN 4 THEN 'Every ' || freq_interval || ' day(s)'
           WHEN 8 THEN 'Every ' || freq_recurrence_factor || ' weeks(s) on ' || coalesce(array_to_string(
               list_filter({_WEEKDAY_NAMES}, lambda day, place: (freq_interval >> (place - 1)) & 1 = 1), ', '), '')
           WHEN 16 THEN 'Day ' || freq_interval || ' of every ' || freq_recurrence_factor || ' month(s)'
           WHEN 32 THEN 'The '
               || MAP {{1: 'First', 2: 'Second', 4: 'Third', 8: 'Fourth', 16: 'Last'}}[freq_relative_interval] || ' '
               || ({_WEEKDAY_NAMES} || ['Day', 'Weekday', 'Weekend Day'])[greatest(freq_interval, 0)]
               || ' of every ' || freq_recurrence_factor || ' month(s)'
           ELSE '' END AS occurs_detail,
       CASE WHEN freq_subday_type = 1 THEN 'Occurs once at ' || {_format_hhmmss("active_start_time")}
           WHEN freq_subday_type IN (2, 4, 8) THEN 'Occurs every ' || freq_subday_interval || ' '
               || MAP {{2: 'Seconds(s)', 4: 'Minute(s)', 8: 'Hour(s)'}}[freq_subday_type]
               || ' between ' || {_format_hhmmss("active_start_time")} || ' and ' || {_format_hhmmss("active_end_time")}
           ELSE '' END AS frequency
FROM (SELECT server_name, job_id, unnest(schedules, recursive := true) FROM agent_jobs)
"""

JOB_RUN_DURATIONS = f"""
WITH {JOB_RUNS_CTE}
SELECT server_name, job_id, job_name, count(*) AS runs, count(*) FILTER (run_status = 0) AS failed_runs,
       min(seconds)::BIGINT AS min_duration_s, {_MEAN_SECONDS} AS avg_duration_s, max(seconds)::BIGINT AS max_duration_s
FROM runs GROUP BY ALL
"""

AGENT_JOB_SESSIONS = f"""
SELECT {SESSION_KEY}, job_id, step_id, job_name, step_name, subsystem, {sanitize_control_chars("command")} AS command
FROM (SELECT DISTINCT {SESSION_KEY}, {SESSION_JOB_ID} AS job_id, {SESSION_STEP_ID} AS step_id
      FROM session_samples WHERE program_name ILIKE 'SQLAgent%')
LEFT JOIN agent_jobs USING (server_name, job_id)
LEFT JOIN (SELECT server_name, job_id, unnest(steps, recursive := true) FROM agent_jobs)
    USING (server_name, job_id, step_id)
"""

AVAILABILITY_GROUP_JOBS = f"""
WITH {LATEST_POLLS_CTE}, {CONTROL_ROWS_CTE}
SELECT server_name, detail01, detail02, count(*) AS entries, polled_at
FROM controls WHERE lower(subject) = 'ag_job' GROUP BY ALL
"""

JOB_START_FORECAST = """
WITH active AS (
    SELECT server_name, job_id, s.*, strptime(nullif(s.next_run_date, 0)::TEXT, '%Y%m%d')::DATE AS first,
           greatest(s.freq_recurrence_factor, 1) AS every,
           greatest(s.freq_subday_interval, 1)
               * CASE s.freq_subday_type WHEN 2 THEN 1 WHEN 4 THEN 60 WHEN 8 THEN 3600 END AS step,
           [t // 10000 * 3600 + t // 100 % 100 * 60 + t % 100 FOR t IN [s.active_start_time, s.active_end_time]] AS span
    FROM (SELECT *, unnest(schedules) AS s FROM agent_jobs WHERE enabled = 1) WHERE s.enabled = 1
), february AS (
    SELECT DATE '2024-02-01' + later::INT AS day FROM range(29) AS days(later)
), places AS (
    SELECT day, code, row_number() OVER (PARTITION BY code ORDER BY day) AS place,
           day = max(day) OVER (PARTITION BY code) AS is_last
    FROM february, range(1, 11) AS codes(code)
    WHERE code IN (dayofweek(day) + 1, 8, if(dayofweek(day) IN (0, 6), 10, 9))
), firing AS (
    SELECT * FROM active, february f
    WHERE day >= first AND CASE freq_type
        WHEN 1 THEN day = first
        WHEN 4 THEN (day - first) % greatest(freq_interval, 1) = 0
        WHEN 8 THEN date_diff('day', date_trunc('week', first + 1), date_trunc('week', day + 1)) % (7 * every) = 0
            AND freq_interval & (1 << dayofweek(day)) != 0
        WHEN 16 THEN date_diff('month', first, day) % every = 0 AND dayofmonth(day) = freq_interval
        WHEN 32 THEN date_diff('month', first, day) % every = 0 AND EXISTS (
            SELECT 1 FROM places p WHERE p.day = f.day AND code = freq_interval
                AND if(freq_relative_interval = 16, is_last, freq_relative_interval = [1, 2, 4, 8][place])) END
)
SELECT server_name, day::TIMESTAMP + to_hours(start // 3600) AS hour_start, count(*) AS starts,
       count(DISTINCT job_id) AS jobs
FROM (SELECT *, unnest(if(step IS NULL, span[:1], generate_series(span[1], list_max(span), step))) AS start FROM firing)
GROUP BY ALL
"""
