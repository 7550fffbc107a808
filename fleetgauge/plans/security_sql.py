"""DuckDB reference queries for the security export and audit jobs."""

from fleetgauge.plans.shared_sql import (
    LATEST_POLLS_CTE,
    quote_identifier,
    quote_literal,
)

_DATABASE_KEY = "server_name, database_id"
_PRINCIPAL_KEY = f"{_DATABASE_KEY}, principal_id"
_QUOTED_PRINCIPAL_NAME = quote_identifier("principal_name")
_LOGINS_CTE = """logins AS (
    SELECT * FROM security_principals WHERE database_id = 0 AND principal_type IN ('S', 'U', 'G')
    AND lower(principal_name) != 'sa' AND principal_name NOT ILIKE 'nt authority%'
    AND principal_name NOT ILIKE 'nt service%' AND NOT (principal_name LIKE '##%' AND principal_name LIKE '%##'))"""
_GRANTS_CTE = """grants AS (
    SELECT * EXCLUDE (g), g.* FROM (SELECT *, unnest(permission_list) AS g FROM security_principals))"""
_OBJECT_GRANTS_CTES = f"""{_GRANTS_CTE}, object_grants AS (
    SELECT g.*, object_id, schema_name, object_name, object_type FROM grants g JOIN catalog_objects USING ({_DATABASE_KEY})
    WHERE database_id != 0 AND class_id = 1 AND major_id = object_id)"""
_MEMBERSHIPS_CTE = f"""memberships AS (
    SELECT m.*, r.principal_name AS role_name
    FROM (SELECT *, unnest(member_of) AS role_id FROM security_principals) m
    JOIN security_principals r USING ({_DATABASE_KEY}) WHERE r.principal_id = role_id)"""


def _principal_name_subquery(id_column: str, outer_alias: str) -> str:
    return f"""(SELECT n.principal_name FROM security_principals n WHERE n.server_name = {outer_alias}.server_name
        AND n.database_id = {outer_alias}.database_id AND n.principal_id = {outer_alias}.{id_column})"""


LOGIN_MIGRATION_SCRIPT = f"""
WITH {_LOGINS_CTE}
SELECT server_name, principal_id, principal_name, principal_type,
       'CREATE LOGIN ' || {_QUOTED_PRINCIPAL_NAME} || if(principal_type = 'S',
           ' WITH PASSWORD = $(hash_' || principal_id || ') HASHED, SID = ' || sid
           || ', CHECK_EXPIRATION = ' || if(is_expiration_checked, 'ON', 'OFF')
           || ', CHECK_POLICY = ' || if(is_policy_checked, 'ON', 'OFF') || ',', ' FROM WINDOWS WITH')
           || ' DEFAULT_DATABASE=' || {quote_identifier("default_database")}
           || ', DEFAULT_LANGUAGE=' || {quote_identifier("default_language")} || ';' AS create_script,
       if(principal_type = 'S', 'IF EXISTS (SELECT 1 FROM sys.server_principals WHERE name = N'
           || {quote_literal("principal_name")} || ' AND sid <> ' || sid || ') DROP LOGIN ' || {_QUOTED_PRINCIPAL_NAME} || ';', NULL)
           AS drop_script
FROM logins
"""

SERVER_ACCESS_SCRIPT = f"""
WITH {_LOGINS_CTE}, {_GRANTS_CTE}, {_MEMBERSHIPS_CTE}
SELECT server_name, principal_id, principal_name, 'role' AS section,
       'EXEC master..sp_addsrvrolemember @loginame = N' || {quote_literal("principal_name")}
           || ', @rolename = N' || {quote_literal("role_name")} AS script
FROM memberships SEMI JOIN logins USING ({_PRINCIPAL_KEY})
UNION ALL
SELECT server_name, principal_id, principal_name, 'permission',
       if(state_desc = 'GRANT_WITH_GRANT_OPTION',
          'GRANT ' || permission_name || ' TO ' || {_QUOTED_PRINCIPAL_NAME} || ' WITH GRANT OPTION',
          state_desc || ' ' || permission_name || ' TO ' || {_QUOTED_PRINCIPAL_NAME})
FROM grants SEMI JOIN logins USING ({_PRINCIPAL_KEY})
"""

USER_MIGRATION_SCRIPT = f"""
SELECT {_PRINCIPAL_KEY}, principal_name, login_name, 'CREATE USER ' || {_QUOTED_PRINCIPAL_NAME} || if(principal_type = 'C',
    ' FOR CERTIFICATE ' || certificate.name,
    if(login_name IS NULL, ' WITHOUT LOGIN', ' FOR LOGIN ' || {quote_identifier("login_name")})
    || if(default_schema IS NULL AND principal_type = 'G', '',
          ' WITH DEFAULT_SCHEMA = ' || {quote_identifier("coalesce(default_schema, 'dbo')")})) AS script
FROM (SELECT *, (SELECT arg_min(l.principal_name, l.principal_id) FROM security_principals l WHERE l.database_id = 0
                 AND l.server_name = u.server_name AND l.sid = u.sid AND u.principal_type != 'C') AS login_name
      FROM security_principals u)
WHERE database_id != 0 AND principal_id > 4
  AND (principal_type IN ('S', 'U', 'G') OR (principal_type = 'C' AND certificate IS NOT NULL))
"""

ROLE_AND_CERTIFICATE_SCRIPT = f"""
WITH own AS (
    SELECT *, {_principal_name_subquery("owning_principal_id", "p")} AS owner_name FROM security_principals p
    WHERE database_id != 0 AND principal_id > 4 AND NOT is_fixed_role
)
SELECT {_PRINCIPAL_KEY}, 'role' AS kind,
       'CREATE ROLE ' || {_QUOTED_PRINCIPAL_NAME} || ' AUTHORIZATION ' || {quote_identifier("owner_name")} AS script
FROM own WHERE principal_type = 'R' AND owner_name IS NOT NULL
UNION ALL
SELECT {_PRINCIPAL_KEY}, 'application role',
       'CREATE APPLICATION ROLE ' || principal_name || ' WITH DEFAULT_SCHEMA = ' || {quote_identifier("default_schema")}
FROM own WHERE principal_type = 'A'
UNION ALL
SELECT {_PRINCIPAL_KEY}, 'certificate',
       'CREATE CERTIFICATE ' || certificate.name || ' WITH SUBJECT = ' || {quote_literal("certificate.issuer_name")}
           || strftime(certificate.expiry_date, ', EXPIRY_DATE = ''%Y-%m-%d %H:%M:%S''')
FROM security_principals WHERE database_id != 0 AND certificate IS NOT NULL
"""

DATABASE_GRANT_SCRIPT = f"""
WITH {_GRANTS_CTE}, scripted AS (
    SELECT {_PRINCIPAL_KEY}, class_id, major_id, code,
           if(state = 'W', 'GRANT', state_desc) || ' ' || permission_name || CASE class_id
               WHEN 0 THEN if(principal_id > 4, '', NULL)
               WHEN 1 THEN (SELECT ' ON ' || {quote_identifier("schema_name")} || '.' || {quote_identifier("object_name")}
                   FROM catalog_objects o WHERE o.server_name = g.server_name AND o.database_id = g.database_id
                   AND object_id = major_id AND object_type NOT IN ('IT', 'S', 'X'))
               WHEN 3 THEN (SELECT ' ON SCHEMA::' || {quote_identifier("min(schema_name)")} FROM catalog_objects o
                   WHERE o.server_name = g.server_name AND o.database_id = g.database_id AND schema_id = major_id) END
           || ' TO ' || {_QUOTED_PRINCIPAL_NAME} || if(state = 'W', ' WITH GRANT OPTION', '')
           || if(class_id = 3, ' AS ' || {quote_identifier(_principal_name_subquery("grantor_id", "g"))}, '') AS script
    FROM grants g WHERE database_id != 0
)
SELECT * FROM scripted WHERE script IS NOT NULL
"""

ROLE_MEMBERSHIP_SCRIPT = f"""
WITH {_MEMBERSHIPS_CTE}
SELECT {_DATABASE_KEY}, role_id, principal_id AS member_id, principal_type = 'R' AS is_nested,
       'EXEC sp_addrolemember ' || {quote_literal("role_name")} || ', ' || {quote_literal("principal_name")} AS script
FROM memberships WHERE database_id != 0 AND (principal_type = 'R' OR principal_id > 4)
"""

DATABASE_SECURITY_EXPORT = f"""
WITH written AS (
    SELECT {_DATABASE_KEY}, if(principal_type = 'C', 3, 2) AS section_no
    FROM ({USER_MIGRATION_SCRIPT}) JOIN security_principals USING ({_PRINCIPAL_KEY})
    UNION ALL SELECT {_DATABASE_KEY}, CASE kind WHEN 'certificate' THEN 1 WHEN 'role' THEN 5 ELSE 6 END
    FROM ({ROLE_AND_CERTIFICATE_SCRIPT})
    UNION ALL SELECT {_DATABASE_KEY}, CASE class_id WHEN 3 THEN 4 WHEN 0 THEN 8 ELSE 9 END FROM ({DATABASE_GRANT_SCRIPT})
    UNION ALL SELECT {_DATABASE_KEY}, if(is_nested, 7, 10) FROM ({ROLE_MEMBERSHIP_SCRIPT})
)
SELECT {_DATABASE_KEY}, section_no, count(written.section_no) AS statements
FROM (SELECT DISTINCT {_DATABASE_KEY}, unnest(range(1, 11))::INT AS section_no
      FROM security_principals WHERE database_id != 0)
LEFT JOIN written USING ({_DATABASE_KEY}, section_no) GROUP BY ALL
"""

OBJECT_PERMISSION_LISTING = f"""
WITH {_OBJECT_GRANTS_CTES}
SELECT {_PRINCIPAL_KEY}, object_id, code, schema_name, object_name, principal_name, permission_name, state, state_desc,
       state_desc || ' ' || permission_name || ' on [' || schema_name || '].[' || object_name || '] to ['
           || principal_name || ']' AS sentence,
       row_number() OVER (PARTITION BY {_DATABASE_KEY} ORDER BY schema_name, object_name, principal_name, permission_name,
                          object_id, principal_id, code) AS position
FROM object_grants
"""

EFFECTIVE_ROLE_MEMBERS = f"""
WITH RECURSIVE {_MEMBERSHIPS_CTE}, routes AS (
    SELECT {_DATABASE_KEY}, role_id, principal_id AS member_id, [role_id] AS visited, role_name,
           principal_name AS member_name, principal_type AS member_type
    FROM memberships
    UNION ALL
    SELECT {_DATABASE_KEY}, m.role_id, member_id, list_append(visited, m.role_id), m.role_name, member_name, member_type
    FROM routes r JOIN memberships m USING ({_DATABASE_KEY})
    WHERE m.principal_id = r.role_id AND NOT list_contains(visited, m.role_id)
)
SELECT {_DATABASE_KEY}, role_id, member_id, min(len(visited))::INT AS distance, role_name, member_name, member_type
FROM routes WHERE role_id != member_id GROUP BY ALL
"""

EFFECTIVE_PERMISSIONS = f"""
WITH RECURSIVE {_MEMBERSHIPS_CTE}, {_GRANTS_CTE}, sources AS (
    SELECT {_DATABASE_KEY}, principal_id AS user_id, unnest([principal_id, 0]) AS principal_id
    FROM security_principals WHERE database_id != 0 AND principal_type IN ('S', 'U', 'G')
    UNION
    SELECT {_DATABASE_KEY}, user_id, role_id FROM sources JOIN memberships USING ({_PRINCIPAL_KEY})
)
SELECT {_DATABASE_KEY}, user_id AS principal_id, class_id, major_id, permission_name,
       if(bool_or(state = 'D'), 'DENY', 'GRANT') AS outcome, count(DISTINCT g.principal_id) AS source_count,
       bool_or(g.principal_id = user_id) AS is_direct
FROM sources JOIN grants g USING ({_PRINCIPAL_KEY}) GROUP BY ALL
"""

ENTITLEMENT_DRIFT = f"""
WITH {_OBJECT_GRANTS_CTES}
SELECT database_name, role_name, object_path, permission_name, state, holders, copies, first_holder
FROM (SELECT lower(database_name) AS database_name, lower(principal_name) AS role_name,
             lower(schema_name || '.' || object_name) AS object_path, permission_name, state,
             count(DISTINCT ({_PRINCIPAL_KEY})) AS holders, min(server_name) AS first_holder
      FROM object_grants WHERE principal_type = 'R' GROUP BY ALL)
JOIN (SELECT lower(database_name) AS database_name, lower(principal_name) AS role_name, count(*) AS copies
      FROM security_principals WHERE principal_type = 'R' AND database_id != 0 GROUP BY ALL)
    USING (database_name, role_name)
WHERE holders < copies
"""

REPLICA_LOGIN_MISMATCHES = f"""
WITH {_LOGINS_CTE}, {LATEST_POLLS_CTE}, pairs AS (
    SELECT DISTINCT server_name AS secondary_server, lower(primary_replica) AS named
    FROM (SELECT lower(server_name) AS polled, unnest(availability_groups, recursive := true) FROM polls)
    JOIN security_principals ON lower(server_name) = polled AND database_id = 0 WHERE named != polled
)
SELECT secondary_server, p.server_name AS primary_server, p.principal_id, p.principal_name,
       if(count(s.principal_id) = 0, 'missing', 'sid differs') AS problem
FROM pairs JOIN logins p ON lower(p.server_name) = named
LEFT JOIN logins s ON s.server_name = secondary_server AND lower(s.principal_name) = lower(p.principal_name)
GROUP BY ALL HAVING count(s.principal_id) FILTER (s.sid IS NOT DISTINCT FROM p.sid) = 0
"""
