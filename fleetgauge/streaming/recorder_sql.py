"""DuckDB SQL for the blocking history after all samples have arrived."""

from fleetgauge.plans.blocking_sql import HISTORY_CTES

RECORD_BLOCKED_SESSIONS = f"WITH {HISTORY_CTES} SELECT * EXCLUDE (sql_handle, first_resource, blocked) FROM history"
