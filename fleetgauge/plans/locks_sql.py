"""DuckDB SQL equivalents of the lock and transaction reports."""

from fleetgauge.plans.shared_sql import (
    PARTITIONS_CTE,
    REQUEST_KEY,
    SAMPLE_KEY,
    SESSION_KEY,
    SESSIONS_CTE,
    TRANSACTIONS_CTE,
    parse_integer,
    page_type,
)


def _extract_description_id(key: str) -> str:
    first_match = f"list_filter(items, lambda x: starts_with(x, '{key} = '))[1]"
    return parse_integer(f"split_part({first_match}, ' = ', 2)")


_PARSED_LOCKS_CTE = f"""parsed AS (
    SELECT *, if(resource_type = 'OBJECT', entity_id, {_extract_description_id("object_id")}) AS object_id,
           if(resource_type IN ('FILE', 'PAGE', 'EXTENT', 'RID'), {parse_integer("address[1]")}, NULL) AS file_id,
           if(resource_type IN ('PAGE', 'EXTENT', 'RID'), {parse_integer("address[2]")}, NULL) AS page_no,
           if(resource_type IN ('PAGE', 'KEY', 'RID', 'HOBT'), entity_id, NULL) AS hobt_id,
           if(resource_type = 'ALLOCATION_UNIT', entity_id, NULL) AS allocation_unit_id,
           {_extract_description_id("index_id or stats_id")} AS index_id, {_extract_description_id("schema_id")} AS schema_id,
           {_extract_description_id("principal_id")} AS principal_id
    FROM (SELECT DISTINCT *, string_split(trim(resource_description, ' '), ':') AS address,
                 list_transform(string_split(resource_description, ','), lambda x: trim(x, ' ')) AS items
          FROM lock_samples))"""
_WRITE_TRANSACTIONS_CTES = f"""{SESSIONS_CTE}, {TRANSACTIONS_CTE}, writing AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM request_samples r WHERE r.server_name = t.server_name
                          AND r.sampled_at = t.sampled_at AND r.session_id = t.session_id) AS is_idle
    FROM transactions t WHERE begin_time IS NOT NULL AND database_id != 32767)"""

LOCK_ROLLUP = f"""
WITH {_PARSED_LOCKS_CTE}
SELECT {REQUEST_KEY}, database_id, resource_type || if(resource_subtype = '', '', '.' || resource_subtype) AS lock_type,
       object_id, file_id, {page_type("page_no")} AS page_type, hobt_id, allocation_unit_id, index_id, schema_id,
       principal_id,
       if(coalesce(object_id, file_id, hobt_id, allocation_unit_id, index_id, schema_id, principal_id) IS NULL,
          nullif(rtrim(resource_description, ' '), ''), NULL) AS description,
       request_mode, request_status, count(*) AS request_count
FROM parsed GROUP BY ALL
"""

LOCKED_OBJECTS = f"""
WITH {_PARSED_LOCKS_CTE}, {PARTITIONS_CTE}, led AS (
    SELECT l.* REPLACE (coalesce(p.object_id, l.object_id) AS object_id, coalesce(p.index_id, l.index_id) AS index_id)
    FROM parsed l LEFT JOIN parts p ON p.server_name = l.server_name AND p.database_id = l.database_id
        AND (p.hobt_id = l.hobt_id OR p.allocation_unit_id = l.allocation_unit_id)
    QUALIFY row_number() OVER (PARTITION BY l.server_name, sampled_at, lock_address ORDER BY p.object_id) = 1
), schemas AS (SELECT server_name, database_id, schema_id, min(schema_name) AS name FROM catalog_objects GROUP BY ALL)
SELECT server_name, database_id, resource_type, coalesce(schema_name, schemas.name) AS schema_name, object_name,
       list_filter(index_list, lambda x: x.index_id = index_id)[1].name AS index_name, principal_name,
       count(*) AS locks, count(*) FILTER (request_status != 'GRANT') AS waiting
FROM led LEFT JOIN schemas USING (server_name, database_id, schema_id)
LEFT JOIN catalog_objects USING (server_name, database_id, object_id)
LEFT JOIN security_principals USING (server_name, database_id, principal_id)
GROUP BY ALL
"""

LOCK_PAGE_TYPES = f"""
WITH {_PARSED_LOCKS_CTE}
SELECT server_name, database_id, file_id, {page_type("page_no")} AS page_type, count(*) AS locks,
       count(*) FILTER (request_status != 'GRANT') AS waiting
FROM parsed WHERE page_no IS NOT NULL GROUP BY ALL
"""

OPEN_TRANSACTIONS = f"""
WITH {_WRITE_TRANSACTIONS_CTES}
SELECT {SESSION_KEY}, transaction_id, database_id, database_name, begin_time,
       date_diff('minute', date_trunc('minute', begin_time), date_trunc('minute', sampled_at)) AS minutes, is_idle,
       row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY begin_time, session_id, transaction_id, database_id)::INT
           AS position
FROM writing
"""

IDLE_OPEN_TRANSACTIONS = f"""
WITH {_WRITE_TRANSACTIONS_CTES}
SELECT server_name, session_id, transaction_id, w.database_id, w.database_name, begin_time,
       rtrim(login_name, ' ') AS login_name, rtrim(host_name, ' ') AS host_name,
       rtrim(program_name, ' ') AS program_name,
       count(*) AS idle_samples, min(sampled_at) AS first_seen, max(sampled_at) AS last_seen
FROM writing w JOIN sessions USING ({SESSION_KEY}) WHERE is_idle GROUP BY ALL
"""

TRANSACTION_LOG_USE = f"""
WITH {SESSIONS_CTE}, {TRANSACTIONS_CTE}, per_database AS (
    SELECT {SESSION_KEY}, database_id, coalesce(min(database_name), '(null)') AS name, min(begin_time) AS begun,
           sum(log_records) AS records, sum(log_bytes) // 1024 AS kb
    FROM transactions WHERE database_id < 32767 AND (begin_time IS NULL OR begin_time <= sampled_at) GROUP BY ALL
)
SELECT {SESSION_KEY}, max(begun) AS tran_start_time,
       string_agg(name || ': ' || records || ' (' || kb || ' kB)', ',' ORDER BY begun DESC NULLS LAST, database_id)
           AS tran_log_writes,
       sum(records)::BIGINT AS log_records, sum(kb)::BIGINT AS log_kb
FROM per_database GROUP BY ALL
"""
