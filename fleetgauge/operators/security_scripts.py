"""Generate scripts that recreate logins, users, roles and permissions on another server, without passwords."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import decode
from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.text import (
    bracketed,
    format_template,
    null_to_empty,
    quoted,
    text_if,
)
from fleetgauge.keys import DATABASE, PRINCIPAL, SERVER
from fleetgauge.operators import principals as p
from fleetgauge.operators.catalog import schemas
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.skew import join_aggregate

DEFAULT_SCHEMA = "dbo"
# Internal tables, system tables and extended procedures, whose permissions are built into the server.
ENGINE_OBJECT_TYPES = ("IT", "S", "X")

# Sections of a database's security script, in execution order.
SECTIONS = {
    1: "certificates",
    2: "users",
    3: "certificate users",
    4: "schema permissions",
    5: "roles",
    6: "application roles",
    7: "nested roles",
    8: "database permissions",
    9: "object permissions",
    10: "role memberships",
}

# Formats certificate and application role names. Scripts intended for execution bracket-quote them.
NameFormatter = Callable[[str], Column]


def _user_defined_principals(principals: DataFrame) -> DataFrame:
    return p.filter_database_scope(principals).where(
        p.is_user_defined() & ~F.col("is_fixed_role")
    )


def _on_or_off(flag: str) -> Column:
    return F.when(F.col(flag), "ON").otherwise("OFF")


def _grant_statement(has_grant_option: Column, on_clause: Column) -> Column:
    """Build the SQL statement for a permission row. ``on_clause`` may be an empty string."""
    verb = F.when(has_grant_option, "GRANT").otherwise(F.col("state_desc"))
    option = text_if(has_grant_option, " WITH GRANT OPTION")
    return format_template(
        "{} {}{} TO {}{}",
        verb,
        "permission_name",
        on_clause,
        bracketed("principal_name"),
        option,
    )


def login_scripts(principals: DataFrame) -> DataFrame:
    """Build scripts to create each login with its original SID and drop a same-named login with a different SID.

    Password hashes are replaced by the script variable ``hash_<principal id>``, which must be set to run the script.
    """
    login_name = bracketed("principal_name")
    has_password = p.is_type(p.PASSWORD_ACCOUNT)
    password_checks = _on_or_off("is_expiration_checked"), _on_or_off(
        "is_policy_checked"
    )
    password_template = "WITH PASSWORD = $(hash_{}) HASHED, SID = {}, CHECK_EXPIRATION = {}, CHECK_POLICY = {},"
    auth_clause = F.when(
        has_password,
        format_template(
            password_template,
            F.col("principal_id").cast("string"),
            "sid",
            *password_checks,
        ),
    )
    create_script = format_template(
        "CREATE LOGIN {} {} DEFAULT_DATABASE={}, DEFAULT_LANGUAGE={};",
        login_name,
        auth_clause.otherwise("FROM WINDOWS WITH"),
        bracketed("default_database"),
        bracketed("default_language"),
    )
    drop_script = format_template(
        "IF EXISTS (SELECT 1 FROM sys.server_principals WHERE name = N{} AND sid <> {}) DROP LOGIN {};",
        quoted("principal_name"),
        "sid",
        login_name,
    )
    return p.logins(principals).select(
        *SERVER,
        "principal_id",
        "principal_name",
        "principal_type",
        create_script.alias("create_script"),
        F.when(has_password, drop_script).alias("drop_script"),
    )


def login_script_lines(scripts: DataFrame) -> DataFrame:
    """Explode ``login_scripts`` into statements: DROP in ``step`` 0 and an idempotent CREATE in step 1."""
    create_if_missing = format_template(
        "IF SUSER_ID(N{}) IS NULL {}", quoted("principal_name"), "create_script"
    )
    lines = scripts.select(
        "*",
        F.posexplode(F.array("drop_script", create_if_missing)).alias("step", "script"),
    )
    return lines.where("script IS NOT NULL")


def server_access_scripts(principals: DataFrame) -> DataFrame:
    """Build the statements that assign each login its server roles and server permissions."""
    logins = p.logins(principals)
    login_columns = [*SERVER, "principal_id", "principal_name"]
    quoted_names = quoted("principal_name"), quoted("role_name")
    membership_script = format_template(
        "EXEC master..sp_addsrvrolemember @loginame = N{}, @rolename = N{}",
        *quoted_names,
    )
    grant_script = _grant_statement(
        F.col("state_desc") == "GRANT_WITH_GRANT_OPTION", F.lit("")
    )
    roles = p.memberships(logins, principals).select(
        *login_columns,
        F.lit("role").alias("section"),
        membership_script.alias("script"),
    )
    grants = p.explode_permissions(logins).select(
        *login_columns,
        F.lit("permission").alias("section"),
        grant_script.alias("script"),
    )
    return roles.unionByName(grants)


def user_scripts(
    principals: DataFrame, format_name: NameFormatter = F.col
) -> DataFrame:
    """Build a CREATE USER statement per database user, mapped to its certificate or the login with the same SID."""
    is_certificate_user = p.is_type(p.CERTIFICATE_USER)
    users = p.filter_database_scope(principals).where(
        p.is_user_defined()
        & (
            p.is_type(*p.ACCOUNT_TYPES)
            | (is_certificate_user & F.isnotnull("certificate"))
        )
    )
    login_names = (
        p.filter_server_scope(principals)
        .where("sid IS NOT NULL")
        .groupBy(*SERVER, "sid")
    )
    login_names = login_names.agg(
        F.min_by("principal_name", "principal_id").alias("login_name")
    )

    schema = F.coalesce(
        "default_schema", F.when(~p.is_type(p.DOMAIN_GROUP), DEFAULT_SCHEMA)
    )
    login_clause = F.concat(
        F.coalesce(
            format_template("FOR LOGIN {}", bracketed("login_name")),
            F.lit("WITHOUT LOGIN"),
        ),
        null_to_empty(format_template(" WITH DEFAULT_SCHEMA = {}", bracketed(schema))),
    )
    auth_clause = F.when(
        is_certificate_user,
        format_template("FOR CERTIFICATE {}", format_name("certificate.name")),
    ).otherwise(login_clause)
    return join_aggregate(users, login_names, [*SERVER, "sid"], "left").select(
        *PRINCIPAL,
        "principal_name",
        "principal_type",
        F.when(~is_certificate_user, F.col("login_name")).alias("login_name"),
        format_template(
            "CREATE USER {} {}", bracketed("principal_name"), auth_clause
        ).alias("script"),
    )


def role_and_certificate_scripts(
    principals: DataFrame, format_name: NameFormatter = F.col
) -> DataFrame:
    """Build CREATE statements for each database's user-defined roles, application roles and certificates."""

    def select_scripts(kind: str, df: DataFrame, script: Column) -> DataFrame:
        return df.select(*PRINCIPAL, F.lit(kind).alias("kind"), script.alias("script"))

    user_defined = _user_defined_principals(principals)
    roles = select_scripts(
        "role",
        p.with_principal_name(
            user_defined.where(p.is_type(p.ROLE)),
            principals,
            "owning_principal_id",
            "owner_name",
        ),
        format_template(
            "CREATE ROLE {} AUTHORIZATION {}",
            bracketed("principal_name"),
            bracketed("owner_name"),
        ),
    )
    schema = bracketed("default_schema")
    application_roles = select_scripts(
        "application role",
        user_defined.where(p.is_type(p.APPLICATION_ROLE)),
        format_template(
            "CREATE APPLICATION ROLE {} WITH DEFAULT_SCHEMA = {}",
            format_name("principal_name"),
            schema,
        ),
    )
    name = format_name("certificate.name")
    subject = quoted("certificate.issuer_name")
    expiry = F.substring_index(F.col("certificate.expiry_date").cast("string"), ".", 1)
    certificates = select_scripts(
        "certificate",
        p.filter_database_scope(principals).where("certificate IS NOT NULL"),
        format_template(
            "CREATE CERTIFICATE {} WITH SUBJECT = {}, EXPIRY_DATE = '{}'",
            name,
            subject,
            expiry,
        ),
    )
    return roles.unionByName(application_roles).unionByName(certificates)


def grant_scripts(principals: DataFrame, objects: DataFrame) -> DataFrame:
    """Build permission statements for databases, schemas and objects, skipping securables that no longer exist."""
    permissions = p.explode_permissions(p.filter_database_scope(principals))
    database_grants = permissions.where(
        (F.col("class_id") == p.DATABASE_CLASS) & p.is_user_defined()
    )
    object_grants = p.object_permissions(principals, objects).where(
        ~F.col("object_type").isin(*ENGINE_OBJECT_TYPES)
    )
    schema_grants = permissions.where(F.col("class_id") == p.SCHEMA_CLASS).withColumn(
        "schema_id", F.col("major_id")
    )
    schema_grants = join_aggregate(
        schema_grants, schemas(objects), [*DATABASE, "schema_id"]
    )
    schema_grants = p.with_principal_name(
        schema_grants, principals, "grantor_id", "grantor_name"
    )

    has_grant_option = F.col("state") == "W"
    schema = bracketed("schema_name")
    grants_by_class = [
        (database_grants, _grant_statement(has_grant_option, F.lit(""))),
        (
            object_grants,
            _grant_statement(
                has_grant_option,
                format_template(" ON {}.{}", schema, bracketed("object_name")),
            ),
        ),
        (
            schema_grants,
            format_template(
                "{} AS {}",
                _grant_statement(
                    has_grant_option, format_template(" ON SCHEMA::{}", schema)
                ),
                bracketed("grantor_name"),
            ),
        ),
    ]
    key = [*PRINCIPAL, "class_id", "major_id", "code"]
    return reduce(
        DataFrame.unionByName,
        [df.select(*key, script.alias("script")) for df, script in grants_by_class],
    )


def membership_scripts(principals: DataFrame) -> DataFrame:
    """Build the statements that add users and nested roles as role members."""
    members = p.filter_database_scope(principals).where(
        p.is_type(p.ROLE) | p.is_user_defined()
    )
    return p.memberships(members, principals).select(
        *DATABASE,
        "role_id",
        F.col("principal_id").alias("member_id"),
        p.is_type(p.ROLE).alias("is_nested"),
        format_template(
            "EXEC sp_addrolemember {}, {}",
            quoted("role_name"),
            quoted("principal_name"),
        ).alias("script"),
    )


def _role_creation_order(principals: DataFrame) -> DataFrame:
    """Assign each role a ``step`` later than its owning role's. Roles in an ownership cycle come last."""
    roles = (
        _user_defined_principals(principals)
        .where(p.is_type(p.ROLE))
        .select(*PRINCIPAL, "owning_principal_id")
        .dropna()
    )
    edges = roles.selectExpr(
        *DATABASE, "owning_principal_id AS source", "principal_id AS target"
    )
    owners = roles.selectExpr(
        *DATABASE, "principal_id AS source", "true AS is_scripted"
    )
    rooted_edges = edges.join(owners, [*DATABASE, "source"], "left").withColumn(
        "origin", F.when(F.isnull("is_scripted"), 0)
    )
    depths = (
        Graphs.of(rooted_edges, DATABASE)
        .reach()
        .selectExpr(*DATABASE, "node AS principal_id", "distance")
    )
    return roles.join(depths, PRINCIPAL, "left").select(
        *PRINCIPAL, F.coalesce("distance", F.lit(2**31 - 1)).alias("step")
    )


def export_statements(principals: DataFrame, objects: DataFrame) -> DataFrame:
    """Build all statements that recreate each database's security, tagged with a ``section_no`` from ``SECTIONS``.

    Within a section, statements must run in ``step`` order, starting at 1. All identifiers are bracket-quoted.
    """
    # An application role with a null schema would get a null script, so fill in the default schema.
    create_scripts = role_and_certificate_scripts(
        principals.fillna({"default_schema": DEFAULT_SCHEMA}), bracketed
    )
    create_scripts = create_scripts.join(
        _role_creation_order(principals), PRINCIPAL, "left"
    )
    section_by_class = {p.SCHEMA_CLASS: 4, p.DATABASE_CLASS: 8, p.OBJECT_CLASS: 9}
    first_step = F.lit(1)
    sections = [
        (
            user_scripts(principals, bracketed),
            F.when(p.is_type(p.CERTIFICATE_USER), 3).otherwise(2),
            first_step,
        ),
        (
            create_scripts,
            decode("kind", {"certificate": 1, "role": 5, "application role": 6}),
            F.coalesce("step", first_step),
        ),
        (
            grant_scripts(principals, objects),
            decode("class_id", section_by_class),
            first_step,
        ),
        (
            membership_scripts(principals),
            F.when(F.col("is_nested"), 7).otherwise(10),
            first_step,
        ),
    ]
    section_dfs = [
        df.select(
            *DATABASE, section_no.alias("section_no"), "script", step.alias("step")
        )
        for df, section_no, step in sections
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def export_manifest(principals: DataFrame, statements: DataFrame) -> DataFrame:
    """Count the statements per database and section, including empty sections."""
    section_key = [*DATABASE, "section_no"]
    return (
        p.filter_database_scope(principals)
        .select(DATABASE)
        .distinct()
        .withColumn("section_no", F.explode(F.lit(list(SECTIONS))))
        .join(statements.groupBy(section_key).count(), section_key, "left")
        .select(*section_key, null_to_zero("count").alias("statements"))
    )


def export_lines(statements: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add a header comment (step 0) to each section, giving its name and noting if it is empty."""
    empty_suffix = text_if(F.col("statements") == 0, ": none")
    heading = format_template(
        "-- {}. {}{}", "section_no", decode("section_no", SECTIONS), empty_suffix
    )
    headings = manifest.select(
        *DATABASE, "section_no", heading.alias("script"), F.lit(0).alias("step")
    )
    return headings.unionByName(statements)
