"""Common table expressions (CTEs) and SQL expression builders shared by the DuckDB reference queries."""

SAMPLE_KEY = "server_name, sampled_at"
SESSION_KEY = f"{SAMPLE_KEY}, session_id"
REQUEST_KEY = f"{SESSION_KEY}, request_id"

SESSIONS_CTE = "sessions AS (SELECT DISTINCT * FROM session_samples)"
REQUESTS_CTE = """requests AS (
    SELECT DISTINCT *, coalesce(blocking_session_id > 0 AND blocking_session_id != session_id, false) AS blocked
    FROM request_samples)"""
TASKS_CTE = f"""tasks AS (
    SELECT {REQUEST_KEY}, blocked, blocking_session_id AS request_blocker, t.*
    FROM (SELECT *, unnest(tasks) AS t FROM requests))"""

IS_REPORTABLE_RESOURCE = """NOT (starts_with(resource, 'exchangeEvent id=')
    OR starts_with(resource, 'ACCESS_METHODS_DATASET_PARENT'))"""
SESSION_TASKS_CTE = f"""session_tasks AS (
    SELECT {SESSION_KEY}, count(*) AS threads, min(resource) FILTER ({IS_REPORTABLE_RESOURCE}) AS first_resource,
           string_agg('(' || resource || ')', ',' ORDER BY request_id, task_id) FILTER ({IS_REPORTABLE_RESOURCE}) AS wait_resources
    FROM tasks GROUP BY ALL)"""

# Recursively enumerate all blocking chains, tracking visited sessions to avoid cycles.
CHAINS_CTE = f"""chains AS (
    SELECT {SAMPLE_KEY}, session_id AS waiter, blocking_session_id AS holder, [session_id, blocking_session_id] AS visited
    FROM requests WHERE blocked
    UNION ALL
    SELECT {SAMPLE_KEY}, waiter, blocking_session_id, list_append(visited, blocking_session_id)
    FROM chains JOIN requests USING ({SAMPLE_KEY})
    WHERE session_id = holder AND blocked AND NOT list_contains(visited, blocking_session_id))"""

TRANSACTIONS_CTE = f"transactions AS (SELECT {SESSION_KEY}, t.* FROM (SELECT *, unnest(open_trans) AS t FROM sessions))"
QUERY_STATS_CTE = """stats AS (
    SELECT server_name, sql_handle, q.* FROM (SELECT *, unnest(query_stats) AS q FROM cached_batches))"""
BATCHES_CTE = """batches AS (
    SELECT b.*, o.schema_name || '.' || o.object_name AS module
    FROM cached_batches b LEFT JOIN catalog_objects o USING (server_name, database_id, object_id))"""
PARTITIONS_CTE = """parts AS (
    SELECT server_name, database_id, object_id, schema_name, object_name, p.*
    FROM (SELECT *, unnest(partition_list) AS p FROM catalog_objects))"""
LATEST_POLLS_CTE = """polls AS (
    SELECT * FROM fleet_polls WHERE error_text IS NULL
    QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY polled_at DESC, poll_id DESC) = 1)"""
DATABASES_CTE = "dbs AS (SELECT server_name, d.* FROM (SELECT server_name, unnest(database_list) AS d FROM polls))"
CONTROL_ROWS_CTE = """controls AS (
    SELECT server_name, polled_at, place, c.*
    FROM (SELECT *, unnest(control_rows) AS c, generate_subscripts(control_rows, 1) AS place FROM polls))"""
JOB_RUNS_CTE = """runs AS (
    SELECT server_name, job_id, job_name, h.run_status,
           strptime(printf('%08d%06d', h.run_date, h.run_time), '%Y%m%d%H%M%S') AS started,
           h.run_duration // 10000 * 3600 + h.run_duration // 100 % 100 * 60 + h.run_duration % 100 AS seconds
    FROM (SELECT *, unnest(run_history) AS h FROM agent_jobs) WHERE h.step_id = 0)"""

_JOB_STEP_PATTERN = (
    r"'^SQLAgent - TSQL JobStep \(Job 0x([0-9A-Fa-f]{32}) : Step (\d+)\)'"
)
_JOB_ID_HEX = f"upper(nullif(regexp_extract(program_name, {_JOB_STEP_PATTERN}, 1), ''))"
SESSION_JOB_ID = f"""list_transform([{_JOB_ID_HEX}], lambda x: x[7:8] || x[5:6] || x[3:4] || x[1:2] || '-'
    || x[11:12] || x[9:10] || '-' || x[15:16] || x[13:14] || '-' || x[17:20] || '-' || x[21:32])[1]"""
SESSION_STEP_ID = (
    f"try_cast(regexp_extract(program_name, {_JOB_STEP_PATTERN}, 2) AS INT)"
)
IS_USER_CONNECTION = "is_user_process AND lower(database_name) NOT IN ('master', 'model', 'msdb', 'tempdb')"

# DuckDB has no XML parser. These regexes handle the XML format the servers emit, whether complete or truncated.
EVENT_UTC = """try_cast(
    regexp_extract(event_data, '(?s)^<event [^>]*timestamp="([^"]*)Z".*</event>$', 1) AS TIMESTAMP)"""
CPU_RECORDS_CTE = r"""cpu AS (
    SELECT server_name, event_id, collected_at - to_milliseconds(ms_ticks - record_ticks) AS event_time,
           try_cast(regexp_extract(event_data, '(?s)^<Record id="(-?\d+)".*</Record>$', 1) AS BIGINT) AS record_id,
           try_cast(regexp_extract(event_data, '<ProcessUtilization>(-?\d+)<', 1) AS INT) AS sql_cpu,
           try_cast(regexp_extract(event_data, '<SystemIdle>(-?\d+)<', 1) AS INT) AS idle
    FROM event_records
    WHERE object_name = 'RING_BUFFER_SCHEDULER_MONITOR' AND event_time IS NOT NULL
      AND record_id IS NOT NULL AND sql_cpu IS NOT NULL AND idle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_name, record_id, event_time ORDER BY event_id DESC) = 1)"""


def statement(start: str = "start_offset", end: str = "end_offset") -> str:
    prefix_expr = f"if({end} IN (0, -1), batch_text, left(batch_text, greatest(floor({end} / 2)::INT + 1, 0)))"
    substring_expr = f"substr({prefix_expr}, greatest(floor({start} / 2)::INT + 1, 1))"
    return (
        f"CASE WHEN {start} IS NOT NULL AND {end} IS NOT NULL THEN {substring_expr} END"
    )


def sanitize_control_chars(text: str) -> str:
    return rf"regexp_replace(replace({text}, chr(0), ''), '[\x01-\x08\x0b\x0c\x0e-\x1f]', '?', 'g')"


def quote_identifier(name: str) -> str:
    return f"('[' || replace({name}, ']', ']]') || ']')"


def quote_literal(text: str) -> str:
    return f"('''' || replace({text}, '''', '''''') || '''')"


def divide_and_round(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Divide and round half away from zero using integer arithmetic, because DuckDB divides decimals as doubles."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    unscaled_value = f"sign({numerator}) * ((2 * abs({numerator}) * {10**scale} + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def page_type(page: str) -> str:
    return f"""CASE WHEN {page} IS NULL THEN NULL
        WHEN {page} = 1 OR {page} % 8088 = 0 THEN 'PFS' WHEN {page} = 2 OR {page} % 511232 = 0 THEN 'GAM'
        WHEN {page} = 3 OR ({page} - 1) % 511232 = 0 THEN 'SGAM' WHEN ({page} - 6) % 511232 = 0 THEN 'DCM'
        WHEN ({page} - 7) % 511232 = 0 THEN 'BCM' ELSE '*' END"""


def item(key: str) -> str:
    return f"nullif(regexp_extract(resource, ' {key}=([^ ]*)', 1), '')"


def parse_integer(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '^[+-]?[0-9]+$') AS BIGINT)"


def extract_page_part(group_index: int) -> str:
    return f"try_cast(regexp_extract(resource, '^([0-9]+):([0-9]+):([0-9]+)$', {group_index}) AS BIGINT)"


def _decode_xml_entities(text: str) -> str:
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "amp": "&",
    }.items():
        text = f"replace({text}, '&{entity};', '{character}')"
    return f"nullif({text}, '')"


def xml_attribute(xml: str, name: str) -> str:
    return _decode_xml_entities(
        f"""regexp_extract({xml}, '^<[^>]* {name}="([^"]*)"', 1)"""
    )


def xml_text(xml: str, tag: str) -> str:
    return _decode_xml_entities(f"regexp_extract({xml}, '<{tag}>([^<]*)</{tag}>', 1)")
