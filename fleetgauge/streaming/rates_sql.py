"""DuckDB SQL for the sliding-window blocking rates, assuming no late data."""

from fleetgauge.plans.shared_sql import REQUESTS_CTE

SLIDING_BLOCKING_RATE = f"""
WITH {REQUESTS_CTE}
SELECT server_name, date_trunc('minute', sampled_at) - to_minutes(back) AS window_start, count(*) AS requests,
       count(*) FILTER (blocked) AS blocked_requests, count(*) FILTER (blocked) / count(*) AS blocked_rate,
       max(wait_time) FILTER (blocked) AS max_wait_time, 0::BIGINT AS late_requests
FROM requests, range(5) AS minutes(back) GROUP BY server_name, window_start
"""
