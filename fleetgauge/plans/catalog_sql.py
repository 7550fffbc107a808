"""DuckDB SQL equivalents of the catalog jobs."""

from fleetgauge.plans.shared_sql import PARTITIONS_CTE, quote_identifier

_OBJECT_KEY = "server_name, database_id, object_id"
_TABLES_CTE = f"""tables AS (
    SELECT *, {quote_identifier("object_name")} AS short, {quote_identifier("schema_name")} || '.' || short AS long
    FROM catalog_objects WHERE object_type = 'U'
), cols AS (SELECT {_OBJECT_KEY}, unnest(column_list, recursive := true) FROM tables
), checks AS (SELECT {_OBJECT_KEY}, unnest(check_list, recursive := true) FROM tables
), indexes AS (SELECT {_OBJECT_KEY}, i.* FROM (SELECT *, unnest(index_list) AS i FROM tables)
), index_cols AS (
    SELECT k.*, {quote_identifier("name")} AS label
    FROM (SELECT {_OBJECT_KEY}, index_id, unnest(index_columns, recursive := true) FROM indexes) k
    JOIN cols USING ({_OBJECT_KEY}, column_id))"""

TABLE_DDL = f"""
WITH {_TABLES_CTE}, definitions AS (
    SELECT {_OBJECT_KEY}, list({quote_identifier("name")} || ' ' || data_type || CASE
            WHEN data_type = 'decimal' AND num_precision + num_scale IS NOT NULL
                THEN '(' || num_precision || ', ' || num_scale || ')'
            WHEN data_type IN ('sql_variant', 'text', 'ntext', 'xml') OR max_length IS NULL THEN ''
            WHEN max_length = -1 THEN '(MAX)' ELSE '(' || max_length || ')' END
        || coalesce(' IDENTITY(' || identity_start || ',' || identity_step || ')', '')
        || if(is_nullable, ' NULL', ' NOT NULL') || coalesce(' DEFAULT ' || default_text, '')
        ORDER BY column_id) AS defined
    FROM cols GROUP BY ALL
), primary_keys AS (
    SELECT {_OBJECT_KEY}, {quote_identifier("name")} || ' PRIMARY KEY ('
        || coalesce(string_agg(label, ', ' ORDER BY key_ordinal) FILTER (key_ordinal > 0), '') || ')' AS primary_key
    FROM indexes LEFT JOIN index_cols USING ({_OBJECT_KEY}, index_id) WHERE is_primary_key GROUP BY {_OBJECT_KEY}, name
), checked AS (
    SELECT {_OBJECT_KEY}, list({quote_identifier("name")} || ' CHECK ' || clause ORDER BY name) AS clauses FROM checks GROUP BY ALL
), parts AS (
    SELECT {_OBJECT_KEY}, object_name, coalesce(defined, []) AS column_defs, primary_key, coalesce(clauses, []) AS checks,
           short
    FROM tables LEFT JOIN definitions USING ({_OBJECT_KEY}) LEFT JOIN primary_keys USING ({_OBJECT_KEY})
    LEFT JOIN checked USING ({_OBJECT_KEY})
    WHERE lower(object_name) != 'dtproperties' AND object_name NOT ILIKE 'ms%' AND object_name NOT ILIKE 'sysmerge%'
)
SELECT * EXCLUDE (short), concat(
    'CREATE TABLE ', short, E' (\\n    ', array_to_string(column_defs, E',\\n    '), E'\\n)', array_to_string(
        list_transform([primary_key] || checks, lambda x: E'\\nALTER TABLE ' || short || ' ADD CONSTRAINT ' || x), '')
    ) AS script
FROM parts
"""

CONSTRAINT_DDL = f"""
WITH {_TABLES_CTE}
SELECT {_OBJECT_KEY}, 'check' AS kind, name AS constraint_name, NULL AS column_name,
       'ALTER TABLE ' || short || ' DROP CONSTRAINT ' || {quote_identifier("name")} AS drop_script,
       'ALTER TABLE ' || short || ' ADD CONSTRAINT ' || {quote_identifier("name")} || ' CHECK ' || clause AS add_script
FROM checks JOIN tables USING ({_OBJECT_KEY})
UNION ALL
SELECT {_OBJECT_KEY}, 'default', default_name, name,
       'ALTER TABLE ' || long || ' DROP CONSTRAINT ' || {quote_identifier("default_name")},
       'ALTER TABLE ' || long || ' WITH NOCHECK ADD CONSTRAINT ' || {quote_identifier("default_name")}
           || ' DEFAULT ' || default_text || ' FOR ' || {quote_identifier("name")}
FROM cols JOIN tables USING ({_OBJECT_KEY}) WHERE default_name IS NOT NULL AND default_text IS NOT NULL
"""

STATISTICS_DDL = f"""
WITH {_TABLES_CTE}, listed AS (
    SELECT {_OBJECT_KEY}, long, s.* FROM (SELECT *, unnest(stats_list) AS s FROM tables WHERE len(partition_list) > 0)
), labels AS (
    SELECT {_OBJECT_KEY}, stats_id, string_agg({quote_identifier("name")}, ', ' ORDER BY place) AS label
    FROM (SELECT {_OBJECT_KEY}, stats_id, unnest(column_ids) AS column_id, generate_subscripts(column_ids, 1) AS place
          FROM listed)
    JOIN cols USING ({_OBJECT_KEY}, column_id) GROUP BY ALL
)
SELECT {_OBJECT_KEY}, stats_id, name AS stats_name, 'DROP STATISTICS ' || long || '.' || {quote_identifier("name")} AS drop_script,
       concat('CREATE STATISTICS ', {quote_identifier("name")}, ' ON ', long, '(', label, ')', ' WHERE ' || filter_text,
              if(no_recompute, ' WITH NORECOMPUTE', '')) AS create_script
FROM listed LEFT JOIN labels USING ({_OBJECT_KEY}, stats_id) WHERE auto_created OR user_created
"""

INDEX_USAGE_REPORT = f"""
WITH {_TABLES_CTE}, labels AS (
    SELECT {_OBJECT_KEY}, index_id,
           string_agg(label || if(is_descending, ' DESC', ' ASC'), ',' ORDER BY key_ordinal)
               FILTER (key_ordinal > 0 AND NOT is_included) AS keyed,
           string_agg(label, ',' ORDER BY key_ordinal, column_id) FILTER (is_included) AS included
    FROM index_cols GROUP BY ALL
)
SELECT {_OBJECT_KEY}, index_id, object_name, name AS index_name, usage_stats.user_seeks + usage_stats.user_lookups AS uses,
       usage_stats.user_scans AS user_scans, usage_stats.user_updates AS user_updates,
       row_number() OVER (PARTITION BY server_name, database_id ORDER BY uses, object_id, index_id)::INT AS position,
       'DROP INDEX ' || {quote_identifier("name")} || ' ON ' || short AS drop_script,
       concat('CREATE ', if(is_unique, 'UNIQUE ', ''), if(index_id = 1, 'CLUSTERED', 'NONCLUSTERED'), ' INDEX ',
              {quote_identifier("name")}, ' ON ', long, '(', keyed, ')', ' INCLUDE(' || included || ')') AS create_script
FROM indexes JOIN tables USING ({_OBJECT_KEY}) LEFT JOIN labels USING ({_OBJECT_KEY}, index_id)
WHERE index_id > 0 AND usage_stats IS NOT NULL AND NOT is_primary_key
"""

QUEUE_DEPTHS = f"""
WITH {PARTITIONS_CTE}
SELECT *, row_number() OVER (PARTITION BY server_name, database_id ORDER BY depth DESC, object_id)::INT AS position
FROM (SELECT {_OBJECT_KEY}, t.object_name AS queue_name, sum(row_count)::BIGINT AS depth
      FROM catalog_objects t JOIN parts USING ({_OBJECT_KEY})
      WHERE object_type = 'U' AND index_id = 1 AND EXISTS (
          SELECT 1 FROM catalog_objects p WHERE p.server_name = t.server_name AND p.database_id = t.database_id
          AND p.object_type = 'P' AND lower(p.object_name) = lower('PeekPriorityMessage_' || t.object_name || '_V6'))
      GROUP BY ALL)
"""

SCRIPT_LINES = f"""
SELECT {_OBJECT_KEY}, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(module_text, chr(13) || chr(10)) AS lines FROM catalog_objects)
"""

SCHEMA_DRIFT = f"""
WITH copies AS (
    SELECT {_OBJECT_KEY}, [lower(database_name), lower(schema_name), lower(object_name)] AS path,
           list_sort(list_transform(coalesce(column_list, []), lambda c: {{'name': c.name,
               'traits': (c.data_type, c.max_length, c.num_precision, c.num_scale, c.is_nullable)::TEXT}})) AS defined
    FROM catalog_objects WHERE object_type = 'U'
), norms AS (
    SELECT path, defined AS norm, copies, norm_copies
    FROM (SELECT *, count(*) OVER (PARTITION BY path) AS copies,
                 count(*) OVER (PARTITION BY path, defined) AS norm_copies FROM copies)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY norm_copies DESC, {_OBJECT_KEY}) = 1
), sides AS (
    SELECT {_OBJECT_KEY}, path, true AS is_own, unnest(defined, recursive := true) FROM copies
    UNION ALL SELECT {_OBJECT_KEY}, path, false, unnest(norm, recursive := true) FROM copies JOIN norms USING (path)
)
SELECT {_OBJECT_KEY}, name AS column_name, array_to_string(path, '.') AS table_path,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_own) THEN 'added' ELSE 'missing' END AS change,
       copies, norm_copies
FROM sides JOIN norms USING (path) GROUP BY ALL HAVING count(*) = count(DISTINCT traits)
"""
