"""DuckDB SQL for the blocking monitor summary after all samples have arrived."""

from fleetgauge.plans.blocking_sql import BLOCKED_LOG, BLOCKER_LOCK_COUNTS, BLOCKER_LOG
from fleetgauge.streaming.blocking_sql import (
    BLOCKED_STATE_UPSERT,
    BLOCKING_ALERTS,
    SERVER_BLOCKING_EPISODES,
)

BLOCKING_MONITOR = f"""
SELECT server_name, table_name, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM (SELECT server_name, 'blocker_log' AS table_name, sampled_at AS time FROM ({BLOCKER_LOG})
      UNION ALL SELECT server_name, 'blocked_log', sampled_at FROM ({BLOCKED_LOG})
      UNION ALL SELECT server_name, 'blocker_locks', sampled_at FROM ({BLOCKER_LOCK_COUNTS})
      UNION ALL SELECT server_name, 'blocked_state', last_updated FROM ({BLOCKED_STATE_UPSERT})
      UNION ALL SELECT server_name, 'server_blocking_episodes', block_start FROM ({SERVER_BLOCKING_EPISODES})
      UNION ALL SELECT server_name, 'blocking_alerts', sampled_at FROM ({BLOCKING_ALERTS}))
GROUP BY ALL
"""
