"""Filters and joins on the principals table, shared by the security scripts and audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.keys import DATABASE, OBJECT

SERVER_SCOPE = 0
PUBLIC_ROLE_ID = 0
# Principals up to and including this id are built into every database.
LAST_BUILT_IN_ID = 4

# SQL Server codes for principal types and permission classes.
ACCOUNT_TYPES = ("S", "U", "G")
PASSWORD_ACCOUNT = "S"
DOMAIN_GROUP = "G"
ROLE = "R"
APPLICATION_ROLE = "A"
CERTIFICATE_USER = "C"
DATABASE_CLASS = 0
OBJECT_CLASS = 1
SCHEMA_CLASS = 3

# Matches the lowercased names of built-in server logins.
BUILT_IN_LOGIN_PATTERN = r"(?s)\A(?:sa\z|nt authority|nt service|(?=##).*##\z)"


def is_type(*types: str) -> Column:
    return F.col("principal_type").isin(*types)


def is_user_defined() -> Column:
    return F.col("principal_id") > LAST_BUILT_IN_ID


def filter_server_scope(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_id") == SERVER_SCOPE)


def filter_database_scope(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_id") != SERVER_SCOPE)


def logins(principals: DataFrame) -> DataFrame:
    """Return user-created logins, which a new or secondary server does not have by default."""
    return filter_server_scope(principals).where(
        is_type(*ACCOUNT_TYPES)
        & ~F.lower("principal_name").rlike(BUILT_IN_LOGIN_PATTERN)
    )


def with_principal_name(
    df: DataFrame, principals: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the name of the principal referenced by ``id_column``, dropping unmatched rows."""
    principal_names = principals.selectExpr(
        *DATABASE, f"principal_id AS {id_column}", f"principal_name AS {name_column}"
    )
    return df.join(principal_names, [*DATABASE, id_column])


def memberships(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Return one row per direct membership in an existing role, adding ``role_id`` and ``role_name``."""
    return with_principal_name(
        members.withColumn("role_id", F.explode("member_of")),
        principals,
        "role_id",
        "role_name",
    )


def explode_permissions(principals: DataFrame) -> DataFrame:
    """Explode ``permission_list`` into one row per permission, with its struct fields as columns."""
    return principals.select("*", F.inline("permission_list")).drop("permission_list")


def object_permissions(principals: DataFrame, objects: DataFrame) -> DataFrame:
    """Return database principals' permissions on existing objects, with each object's schema, name and type."""
    permissions = explode_permissions(filter_database_scope(principals)).where(
        F.col("class_id") == OBJECT_CLASS
    )
    object_names = objects.select(*OBJECT, "schema_name", "object_name", "object_type")
    return permissions.withColumn("object_id", F.col("major_id")).join(
        object_names, OBJECT
    )
