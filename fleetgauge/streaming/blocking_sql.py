"""DuckDB reference queries for blocking alerts, episodes and state after all samples are processed."""

from fleetgauge.plans.shared_sql import (
    REQUESTS_CTE,
    SAMPLE_KEY,
    SESSION_KEY,
    SESSIONS_CTE,
)

_MAX_SAMPLE_GAP = "INTERVAL 90 SECOND"
_SERVER_TIME_WINDOW = "PARTITION BY server_name ORDER BY sampled_at"
_SAMPLES_CTES = f"""{REQUESTS_CTE}, samples AS (
    SELECT *, row_number() OVER ({_SERVER_TIME_WINDOW}) AS place,
           coalesce(lag(sampled_at) OVER ({_SERVER_TIME_WINDOW}) >= sampled_at - {_MAX_SAMPLE_GAP}, false) AS is_close
    FROM (SELECT {SAMPLE_KEY}, count(DISTINCT session_id) FILTER (blocked) AS blocked_sessions
          FROM requests GROUP BY ALL))"""

BLOCKING_ALERTS = f"""
WITH {_SAMPLES_CTES}
SELECT {SAMPLE_KEY}, blocked_sessions, blocked_sessions >= 20 AS is_point,
       bool_and(is_close) OVER ({_SERVER_TIME_WINDOW} ROWS 3 PRECEDING)
           AND min(blocked_sessions) OVER ({_SERVER_TIME_WINDOW} ROWS 4 PRECEDING) >= 10 AS is_continuous
FROM samples QUALIFY is_point OR is_continuous
"""

BLOCKED_SESSION_EPISODES = f"""
WITH {REQUESTS_CTE}, times AS (
    SELECT *, lag(sampled_at) OVER (PARTITION BY server_name, session_id ORDER BY sampled_at) AS before
    FROM (SELECT DISTINCT {SESSION_KEY} FROM requests WHERE blocked)
), islands AS (
    SELECT *, count(*) FILTER (before IS NULL OR before < sampled_at - {_MAX_SAMPLE_GAP})
        OVER (PARTITION BY server_name, session_id ORDER BY sampled_at) AS island
    FROM times
)
SELECT server_name, session_id, min(sampled_at) AS block_start, max(sampled_at) AS last_seen,
       date_sub('second', block_start, last_seen) AS blocked_seconds, count(DISTINCT sampled_at) AS samples,
       count(DISTINCT blocking_session_id) AS blockers, max(wait_time) AS max_wait_time
FROM islands JOIN requests USING ({SESSION_KEY}) WHERE blocked GROUP BY server_name, session_id, island
"""

SERVER_BLOCKING_EPISODES = f"""
WITH {_SAMPLES_CTES}, islands AS (
    SELECT *, count(*) FILTER (blocked_sessions = 0 OR NOT is_close) OVER ({_SERVER_TIME_WINDOW}) AS island FROM samples
), found AS (
    SELECT server_name, min(sampled_at) AS block_start, max(sampled_at) AS last_seen, max(place) + 1 AS place,
           count(DISTINCT session_id) AS sessions_blocked, max(blocked_sessions) AS peak_sessions
    FROM islands JOIN requests USING ({SAMPLE_KEY}) WHERE blocked GROUP BY server_name, island
)
SELECT server_name, block_start, last_seen, if(is_close, sampled_at, NULL) AS block_end,
       date_sub('second', block_start, last_seen) AS blocked_seconds, sessions_blocked, peak_sessions
FROM found LEFT JOIN samples USING (server_name, place)
"""

BLOCKED_STATE_UPSERT = f"""
WITH RECURSIVE {_SAMPLES_CTES}, {SESSIONS_CTE}, seen AS (
    SELECT DISTINCT {SESSION_KEY}, place, is_close FROM requests JOIN samples USING ({SAMPLE_KEY}) WHERE blocked
), steps AS (
    SELECT *, sampled_at AS last_updated FROM seen s
    WHERE place = (SELECT max(place) FROM samples WHERE server_name = s.server_name)
    UNION ALL
    SELECT b.*, last_updated FROM seen b JOIN steps a USING (server_name, session_id)
    WHERE a.is_close AND b.place = a.place - 1
)
SELECT server_name, session_id, block_start, sampled_at AS last_updated,
       date_sub('second', block_start, sampled_at) AS blocked_seconds,
       coalesce(rtrim(host_name, ' '), '') AS host_name, coalesce(rtrim(program_name, ' '), '') AS program_name
FROM (SELECT server_name, session_id, last_updated AS sampled_at, min(steps.sampled_at) AS block_start
      FROM steps GROUP BY ALL)
LEFT JOIN sessions USING ({SESSION_KEY})
"""
