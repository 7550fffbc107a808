"""Telemetry row builders. All names, SIDs and texts are synthetic test data."""

from datetime import datetime, timedelta
from itertools import count

SERVER = "alpha"
# Shortly before midnight, so that a few minutes of samples span two daily partitions.
START = datetime(2024, 1, 10, 23, 57)

_ids = count(1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _zeros(names: str) -> dict:
    return dict.fromkeys(names.split(), 0)


def session(session_id: int, time: float = 0, **values) -> dict:
    return {
        "server_name": SERVER,
        "sampled_at": at(time),
        "session_id": session_id,
        "is_user_process": True,
        "is_collector": False,
        "status": "running",
        "login_time": at(-3600),
        "login_name": "svc_app",
        "program_name": "app",
        "database_id": 5,
        "database_name": "ledger",
        "last_request_start_time": at(-10),
        **_zeros(
            "cpu_time logical_reads physical_reads writes memory_pages open_tran_count"
        ),
        **values,
    }


def request(
    session_id: int, blocker_id: int | None = 0, time: float = 0, **values
) -> dict:
    return {
        "server_name": SERVER,
        "sampled_at": at(time),
        "session_id": session_id,
        "blocking_session_id": blocker_id,
        "status": "running",
        "command": "SELECT",
        "start_time": at(-10),
        "database_id": 5,
        "database_name": "ledger",
        "sql_handle": "h",
        "plan_handle": "p",
        "start_offset": 0,
        "end_offset": -1,
        **_zeros(
            "request_id wait_time cpu_time logical_reads physical_reads writes granted_pages percent_complete"
        ),
        **values,
    }


def task(
    task_id: int, wait_type: str | None = None, wait_ms: int | None = None, **values
) -> dict:
    counters = _zeros("physical_io context_switches")
    return {
        "task_id": task_id,
        "wait_type": wait_type,
        "wait_ms": wait_ms,
        **counters,
        **values,
    }


def tempdb(allocated: int, deallocated: int) -> dict:
    return {
        "user_alloc": allocated,
        "user_dealloc": 0,
        "internal_alloc": 0,
        "internal_dealloc": deallocated,
    }


def transaction(
    transaction_id: int, begin_seconds: float | None = -60, **values
) -> dict:
    return {
        "transaction_id": transaction_id,
        "database_id": 5,
        "database_name": "ledger",
        "begin_time": None if begin_seconds is None else at(begin_seconds),
        **_zeros("log_records log_bytes"),
        **values,
    }


def lock(
    resource_type: str, description: str = "", entity_id: int | None = 0, **values
) -> dict:
    return {
        "server_name": SERVER,
        "sampled_at": at(0),
        "lock_address": next(_ids),
        "session_id": 1,
        "request_id": 0,
        "resource_type": resource_type,
        "resource_subtype": "",
        "database_id": 5,
        "database_name": "ledger",
        "resource_description": description,
        "entity_id": entity_id,
        "request_mode": "X",
        "request_status": "GRANT",
        **values,
    }


def wait(
    wait_type: str,
    time: float,
    task_count: int,
    wait_ms: int,
    signal_ms: int = 0,
    **values,
) -> dict:
    return {
        "server_name": SERVER,
        "sampled_at": at(time),
        "wait_type": wait_type,
        "waiting_tasks_count": task_count,
        "wait_time_ms": wait_ms,
        "max_wait_time_ms": wait_ms,
        "signal_wait_time_ms": signal_ms,
        **values,
    }


def batch(text: str | None = "SELECT 1", handle: str = "h", **values) -> dict:
    return {
        "server_name": SERVER,
        "sql_handle": handle,
        "encrypted": False,
        "batch_text": text,
        **values,
    }


def query_stat(**values) -> dict:
    counter_names = "total_worker_time total_elapsed_time last_elapsed_time total_logical_reads total_logical_writes"
    statement_key = {"plan_handle": "p", "start_offset": 0, "end_offset": -1}
    return {
        **statement_key,
        "execution_count": 1,
        "recompiles": 0,
        **_zeros(counter_names),
        **values,
    }


def event(object_name: str, event_data: str | None, **values) -> dict:
    return {
        "event_id": next(_ids),
        "server_name": SERVER,
        "collected_at": at(0),
        "utc_offset_hours": 0,
        "object_name": object_name,
        "event_data": event_data,
        **values,
    }


def cpu_record(record_id: int, time: float, sql_cpu: int, idle: int, **values) -> dict:
    health = f"<ProcessUtilization>{sql_cpu}</ProcessUtilization><SystemIdle>{idle}</SystemIdle>"
    body = f"<SchedulerMonitorEvent><SystemHealth>{health}</SystemHealth></SchedulerMonitorEvent>"
    ticks = {"ms_ticks": 10**12, "record_ticks": 10**12 + round(time * 1000)}
    return event(
        "RING_BUFFER_SCHEDULER_MONITOR",
        f'<Record id="{record_id}">{body}</Record>',
        **{**ticks, **values},
    )


def backup(
    backup_set_id: int,
    backup_type: str | None,
    first_lsn: int | None,
    last_lsn: int | None,
    **values,
) -> dict:
    return {
        "server_name": SERVER,
        "backup_set_id": backup_set_id,
        "database_name": "ledger",
        "backup_type": backup_type,
        "first_lsn": first_lsn,
        "last_lsn": last_lsn,
        "devices": [f"disk{backup_set_id}"],
        **values,
    }


def job(name: str, **values) -> dict:
    return {
        "server_name": SERVER,
        "job_id": f"J{next(_ids)}",
        "job_name": name,
        "category": "c",
        "enabled": 1,
        **values,
    }


def run(
    date: int, time: int, status: int = 1, duration: int = 0, step_id: int = 0
) -> dict:
    return {
        "step_id": step_id,
        "run_status": status,
        "run_date": date,
        "run_time": time,
        "run_duration": duration,
    }


def poll(time: float = 0, **values) -> dict:
    return {
        "poll_id": next(_ids),
        "server_name": SERVER,
        "polled_at": at(time),
        **values,
    }


def catalog_object(object_id: int, name: str, object_type: str = "U", **values) -> dict:
    return {
        "server_name": SERVER,
        "database_id": 5,
        "database_name": "ledger",
        "object_id": object_id,
        "schema_id": 1,
        "schema_name": "dbo",
        "object_name": name,
        "object_type": object_type,
        **values,
    }


def column(column_id: int, name: str, data_type: str = "int", **values) -> dict:
    return {
        "column_id": column_id,
        "name": name,
        "data_type": data_type,
        "is_nullable": False,
        **values,
    }


def partition(hobt_id: int, first_page: int = 0, last_page: int = -1, **values) -> dict:
    pages = {"file_id": 1, "first_page": first_page, "last_page": last_page}
    return {
        "hobt_id": hobt_id,
        "index_id": 1,
        "allocation_unit_id": hobt_id + 1000,
        "row_count": 0,
        **pages,
        **values,
    }


def principal(
    principal_id: int, name: str, principal_type: str = "S", **values
) -> dict:
    return {
        "server_name": SERVER,
        "database_id": 5,
        "database_name": "ledger",
        "principal_id": principal_id,
        "principal_name": name,
        "principal_type": principal_type,
        "is_fixed_role": False,
        **values,
    }


def login(principal_id: int, name: str, principal_type: str = "S", **values) -> dict:
    defaults = {
        "database_id": 0,
        "database_name": None,
        "default_database": "master",
        "default_language": "us",
    }
    return principal(principal_id, name, principal_type, **{**defaults, **values})


def permission(
    class_id: int,
    major_id: int,
    name: str = "SELECT",
    state: str = "G",
    grantor_id: int = 1,
) -> dict:
    state_desc = {"G": "GRANT", "D": "DENY", "W": "GRANT_WITH_GRANT_OPTION"}[state]
    ids = {"class_id": class_id, "major_id": major_id, "grantor_id": grantor_id}
    return {
        **ids,
        "code": name[:2],
        "permission_name": name,
        "state": state,
        "state_desc": state_desc,
    }
