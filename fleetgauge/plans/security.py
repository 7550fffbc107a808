"""Jobs that export and audit logins, users, roles and permissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import DATABASE, SERVER
from fleetgauge.operators import access_audit, security_scripts
from fleetgauge.operators.ddl import add_use_statements
from fleetgauge.operators.principals import filter_database_scope
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.sources.workspace import checkpoint_frame


def login_migration_script(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Write scripts to ``login_scripts`` that recreate each server's logins elsewhere with the same SIDs."""
    store = store or Store.scratch(spark)
    logins = security_scripts.login_scripts(Telemetry(spark, data_dir).principals)
    lines = security_scripts.login_script_lines(logins)
    store.replace_scripts(
        "login_scripts", lines, SERVER, ["step", "principal_name", "principal_id"]
    )
    return logins


def server_access_script(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Script each server's role memberships and then its permissions into ``server_access_scripts``."""
    store = store or Store.scratch(spark)
    statements = security_scripts.server_access_scripts(
        Telemetry(spark, data_dir).principals
    )
    lines = statements.withColumn("step", F.col("section") != "role")
    store.replace_scripts("server_access_scripts", lines, SERVER, ["step", "script"])
    return statements


def database_security_export(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Write one complete security script per database to ``security_scripts`` and return the manifest."""
    store = store or Store.scratch(spark)
    tables = Telemetry(spark, data_dir)
    statements = checkpoint_frame(
        security_scripts.export_statements(tables.principals, tables.objects)
    )
    manifest = checkpoint_frame(
        security_scripts.export_manifest(tables.principals, statements)
    )
    lines = add_use_statements(
        security_scripts.export_lines(statements, manifest),
        filter_database_scope(tables.principals),
    )
    store.replace_scripts(
        "security_scripts", lines, DATABASE, ["section_no", "step", "script"]
    )
    return manifest


def user_migration_script(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create database users mapped to logins or certificates, with default schemas."""
    return security_scripts.user_scripts(Telemetry(spark, data_dir).principals).drop(
        "principal_type"
    )


def role_and_certificate_script(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create each database's user-defined roles, application roles and certificates."""
    return security_scripts.role_and_certificate_scripts(
        Telemetry(spark, data_dir).principals
    )


def database_grant_script(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that apply database, schema and object permissions."""
    tables = Telemetry(spark, data_dir)
    return security_scripts.grant_scripts(tables.principals, tables.objects)


def role_membership_script(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that add users and nested roles as role members."""
    return security_scripts.membership_scripts(Telemetry(spark, data_dir).principals)


def object_permission_listing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every object-level permission with a human-readable description."""
    tables = Telemetry(spark, data_dir)
    return access_audit.object_permission_listing(tables.principals, tables.objects)


def effective_role_members(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the direct and transitive members of each role."""
    return access_audit.effective_role_members(Telemetry(spark, data_dir).principals)


def effective_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve permissions granted or denied to each database user directly, via nested roles or via ``public``."""
    return access_audit.effective_permissions(Telemetry(spark, data_dir).principals)


def entitlement_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find object permissions that a role has on some copies of a database but not on others."""
    tables = Telemetry(spark, data_dir)
    return access_audit.entitlement_drift(tables.principals, tables.objects)


def replica_login_mismatches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find logins that would break after a failover because they are missing or have a different SID on a secondary."""
    tables = Telemetry(spark, data_dir)
    return access_audit.replica_login_mismatches(tables.principals, tables.polls)
