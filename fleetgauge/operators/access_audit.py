"""Audit direct and role-inherited permissions, and detect drift between copies of a database or server."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import entries
from fleetgauge.functions.text import format_template
from fleetgauge.keys import DATABASE, PRINCIPAL, SERVER
from fleetgauge.operators import principals as p
from fleetgauge.operators.catalog import qualified_name
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.polls import latest_successful_polls
from fleetgauge.operators.skew import fan_out_join, join_aggregate, with_row_number


def object_permission_listing(principals: DataFrame, objects: DataFrame) -> DataFrame:
    """Format each permission on an existing object as a sentence, numbered per database by object and grantee."""
    name_cols = ["schema_name", "object_name", "principal_name"]
    sentence = format_template(
        "{} {} on [{}].[{}] to [{}]", "state_desc", "permission_name", *name_cols
    )
    permissions = p.object_permissions(principals, objects).select(
        *PRINCIPAL,
        "object_id",
        "code",
        *name_cols,
        "permission_name",
        "state",
        "state_desc",
        sentence.alias("sentence"),
    )
    order_by = [*name_cols, "permission_name", "object_id", "principal_id", "code"]
    return with_row_number(permissions, DATABASE, order_by, as_type="bigint")


def _resolve_transitive_roles(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Expand members to each ``role_id`` reachable from ``member_of``, once per direct role that leads to it.

    Only role-to-role edges are traversed. Users far outnumber roles, so they are joined to the result in one step.
    A missing role has no outgoing edges, but its id is still returned.
    """

    def explode_direct_roles(df: DataFrame) -> DataFrame:
        return df.withColumn("origin", F.explode("member_of")).drop("member_of")

    edges = principals.selectExpr(
        *DATABASE,
        "principal_id AS source",
        "explode(member_of) AS target",
        "principal_id AS origin",
    )
    memberships = principals.select(*DATABASE, "member_of").unionByName(
        members.select(*DATABASE, "member_of")
    )
    roles_with_members = (
        explode_direct_roles(memberships).select(*DATABASE, "origin").distinct()
    )
    ancestors = Graphs.of(
        edges.join(roles_with_members, [*DATABASE, "origin"], "left_semi"), DATABASE
    ).reach()
    inherited = fan_out_join(
        explode_direct_roles(members),
        ancestors,
        [*DATABASE, "origin"],
        ["principal_id"],
    )
    member_cols = members.drop("member_of").columns
    inherited = inherited.selectExpr(
        *member_cols, "node AS role_id", "distance + 1 AS distance"
    )
    return (
        explode_direct_roles(members)
        .selectExpr(*member_cols, "origin AS role_id", "1 AS distance")
        .unionByName(inherited)
    )


def effective_role_members(principals: DataFrame) -> DataFrame:
    """Return each role's direct and transitive members, with the length of the shortest membership path."""
    member_cols = [*PRINCIPAL, "principal_name", "principal_type"]
    memberships = _resolve_transitive_roles(
        principals.select(*member_cols, "member_of"), principals
    ).where("role_id != principal_id")
    min_distances = memberships.groupBy(*member_cols, "role_id").agg(
        F.min("distance").alias("distance")
    )
    return p.with_principal_name(
        min_distances, principals, "role_id", "role_name"
    ).selectExpr(
        *DATABASE,
        "role_id",
        "principal_id AS member_id",
        "distance",
        "role_name",
        "principal_name AS member_name",
        "principal_type AS member_type",
    )


def effective_permissions(principals: DataFrame) -> DataFrame:
    """Resolve each database user's direct, role-inherited and public permissions. DENY overrides GRANT."""
    db_principals = p.filter_database_scope(principals)
    roles_with_public = F.array_union(
        entries("member_of"), F.array(F.lit(p.PUBLIC_ROLE_ID))
    )
    users = db_principals.where(p.is_type(*p.ACCOUNT_TYPES)).select(
        *PRINCIPAL, roles_with_public.alias("member_of")
    )
    role_sources = _resolve_transitive_roles(users, db_principals).selectExpr(
        *PRINCIPAL, "role_id AS source_id"
    )
    sources = (
        users.selectExpr(*PRINCIPAL, "principal_id AS source_id")
        .unionByName(role_sources)
        .distinct()
    )

    permission_key = ["class_id", "major_id", "permission_name"]
    permissions = p.explode_permissions(db_principals).groupBy(
        *DATABASE, F.col("principal_id").alias("source_id"), *permission_key
    )
    permissions = permissions.agg(F.bool_or(F.col("state") == "D").alias("is_denied"))
    return (
        fan_out_join(sources, permissions, [*DATABASE, "source_id"], ["principal_id"])
        .groupBy(*PRINCIPAL, *permission_key)
        .agg(
            F.when(F.bool_or("is_denied"), "DENY").otherwise("GRANT").alias("outcome"),
            F.count("*").alias("source_count"),
            F.bool_or(F.col("source_id") == F.col("principal_id")).alias("is_direct"),
        )
    )


def entitlement_drift(principals: DataFrame, objects: DataFrame) -> DataFrame:
    """Find object permissions present on only some copies of a role across the fleet, matching by name."""
    roles = p.filter_database_scope(principals).where(
        p.is_type(p.ROLE) & F.isnotnull("database_name")
    )
    roles = roles.withColumns(
        {
            "database_name": F.lower("database_name"),
            "role_name": F.lower("principal_name"),
        }
    )
    role_key = ["database_name", "role_name"]
    permission_key = [*role_key, "object_path", "permission_name", "state"]
    permissions = p.object_permissions(roles, objects).withColumn(
        "object_path", F.lower(qualified_name())
    )
    holders = (
        permissions.select(*permission_key, *PRINCIPAL)
        .distinct()
        .groupBy(permission_key)
    )
    holders = holders.agg(
        F.count("*").alias("holders"), F.min("server_name").alias("first_holder")
    )
    counts = join_aggregate(
        holders, roles.groupBy(role_key).agg(F.count("*").alias("copies")), role_key
    )
    return counts.where("holders < copies").select(
        *permission_key, "holders", "copies", "first_holder"
    )


def replica_login_mismatches(principals: DataFrame, polls: DataFrame) -> DataFrame:
    """Find logins on each primary replica that are missing or have a different SID on one of its secondaries."""
    servers = p.filter_server_scope(principals).select(SERVER).distinct()
    replica_pairs = (
        latest_successful_polls(polls, "availability_groups")
        .select(F.lower("server_name").alias("polled"), F.inline("availability_groups"))
        .where("lower(primary_replica) != polled")
        .join(
            servers.toDF("secondary_server"), F.expr("lower(secondary_server) = polled")
        )
        .join(
            servers.toDF("primary_server"),
            F.expr("lower(primary_server) = lower(primary_replica)"),
        )
        .select("secondary_server", "primary_server")
        .distinct()
    )
    logins = p.logins(principals).withColumn("lower_name", F.lower("principal_name"))
    expected = logins.withColumnRenamed("server_name", "primary_server").join(
        replica_pairs, "primary_server"
    )
    actual = logins.withColumnRenamed("server_name", "secondary_server")
    name_key = ["secondary_server", "lower_name"]
    unmatched = join_aggregate(
        expected,
        actual.select(*name_key, "sid").distinct(),
        [*name_key, "sid"],
        "left_anti",
    )
    problem = F.when(F.isnull("count"), "missing").otherwise("sid differs")
    return join_aggregate(
        unmatched, actual.groupBy(name_key).count(), name_key, "left"
    ).select(
        "secondary_server",
        "primary_server",
        "principal_id",
        "principal_name",
        problem.alias("problem"),
    )
