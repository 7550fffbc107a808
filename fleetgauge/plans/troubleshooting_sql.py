"""DuckDB reference query for the troubleshooting pack manifest."""

from fleetgauge.plans.catalog_sql import INDEX_USAGE_REPORT
from fleetgauge.plans.events_sql import DEADLOCK_REPORTS_CTE
from fleetgauge.plans.locks_sql import OPEN_TRANSACTIONS
from fleetgauge.plans.plan_cache_sql import TOP_QUERIES
from fleetgauge.plans.requests_sql import RUNNING_REQUESTS
from fleetgauge.plans.shared_sql import SAMPLE_KEY
from fleetgauge.plans.waits_sql import TOP_WAITS

TROUBLESHOOTING_PACK = f"""
WITH {DEADLOCK_REPORTS_CTE}, last_samples AS (
    SELECT server_name, max(sampled_at) AS sampled_at FROM session_samples GROUP BY ALL
), written AS (
    SELECT server_name, 'deadlocks' AS section,
           greatest(len(regexp_extract_all(event_data, '<deadlock[ />]')), 1) AS row_count FROM reports
    UNION ALL SELECT server_name, 'running', 1 FROM ({RUNNING_REQUESTS}) JOIN last_samples USING ({SAMPLE_KEY})
    UNION ALL SELECT server_name, 'transactions', 1 FROM ({OPEN_TRANSACTIONS}) JOIN last_samples USING ({SAMPLE_KEY})
    UNION ALL SELECT server_name, 'waits', 1 FROM ({TOP_WAITS})
    UNION ALL SELECT server_name, 'top_queries', 1 FROM ({TOP_QUERIES})
    UNION ALL SELECT server_name, 'indexes', 1 FROM ({INDEX_USAGE_REPORT})
)
SELECT server_name, section, sum(row_count)::BIGINT AS row_count FROM written GROUP BY ALL
"""
