"""DuckDB SQL equivalents of the backup jobs."""

from fleetgauge.plans.shared_sql import (
    CONTROL_ROWS_CTE,
    DATABASES_CTE,
    LATEST_POLLS_CTE,
)

_PARTITION_BY_DATABASE = "PARTITION BY server_name, database_name"
_BACKUPS_CTE = f"""backups AS (
    SELECT *, max(last_lsn) FILTER (backup_type = 'D') OVER ({_PARTITION_BY_DATABASE}) AS full_lsn
    FROM (SELECT DISTINCT * FROM backup_sets WHERE database_name IS NOT NULL))"""

BACKUPS_TAKEN = """
SELECT *, row_number() OVER (
    PARTITION BY server_name ORDER BY backup_finish_date DESC NULLS LAST, backup_set_id DESC, device)::INT AS position
FROM (SELECT DISTINCT server_name, backup_set_id, unnest(devices) AS device, backup_start_date, backup_finish_date
      FROM backup_sets WHERE lower(database_name) = 'ledger')
"""

RESTORE_CHAIN = f"""
WITH {_BACKUPS_CTE}, based AS (
    SELECT *, max(last_lsn) FILTER (backup_type = 'I' AND first_lsn >= full_lsn) OVER ({_PARTITION_BY_DATABASE}) AS diff_lsn
    FROM backups
)
SELECT server_name, backup_set_id, unnest(devices) AS device, database_name,
       CASE backup_type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Transaction Log' END
           AS type_name,
       first_lsn, last_lsn, backup_start_date, backup_size // 1000000 AS size_mb,
       date_diff('second', date_trunc('second', backup_start_date), date_trunc('second', backup_finish_date))
           AS seconds,
       recovery_model
FROM based b
WHERE last_lsn IN (full_lsn, diff_lsn) OR EXISTS (
    SELECT 1 FROM based l WHERE l.server_name = b.server_name AND l.database_name = b.database_name
    AND l.backup_type = 'L' AND l.first_lsn >= coalesce(l.diff_lsn, l.full_lsn) AND l.last_lsn = b.last_lsn)
"""

LOG_CHAIN_GAPS = f"""
WITH {_BACKUPS_CTE}
SELECT server_name, backup_set_id, database_name,
       max(last_lsn) OVER ({_PARTITION_BY_DATABASE} ORDER BY first_lsn, last_lsn, backup_set_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_from,
       first_lsn AS gap_to, full_lsn IS NULL OR first_lsn > full_lsn AS after_last_full
FROM backups WHERE backup_type = 'L' AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL
QUALIFY gap_to > gap_from
"""

BACKUP_LOCATIONS = f"""
WITH {LATEST_POLLS_CTE}, {DATABASES_CTE}, {CONTROL_ROWS_CTE}
SELECT server_name, database_id, name AS database_name, coalesce(override, default_backup_share) AS location,
       override IS NOT NULL AS is_override
FROM (SELECT *, (SELECT last(detail02 ORDER BY place) FROM controls c WHERE c.server_name = d.server_name
                 AND lower(subject) = 'backup_location_override' AND lower(detail01) = lower(d.name)) AS override
      FROM dbs d)
JOIN polls USING (server_name)
"""
