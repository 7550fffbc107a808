"""Key columns that identify entities across the telemetry tables."""

SERVER = ["server_name"]

SAMPLE = [*SERVER, "sampled_at"]
SESSION = [*SAMPLE, "session_id"]
REQUEST = [*SESSION, "request_id"]
LOCK = [*SAMPLE, "lock_address"]
WAIT = [*SAMPLE, "wait_type"]

BATCH = [*SERVER, "sql_handle"]
STATEMENT = [*BATCH, "plan_handle", "start_offset", "end_offset"]
JOB = [*SERVER, "job_id"]
BACKUP = [*SERVER, "backup_set_id"]

DATABASE = [*SERVER, "database_id"]
OBJECT = [*DATABASE, "object_id"]
PRINCIPAL = [*DATABASE, "principal_id"]
