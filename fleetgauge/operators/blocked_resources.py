"""Resolve the wait resources of blocked tasks to names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import resources
from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.tasks import is_lock_wait, select_task_fields
from fleetgauge.functions.text import format_template
from fleetgauge.keys import DATABASE, OBJECT, REQUEST, SERVER
from fleetgauge.operators.catalog import with_owning_object, with_page_owner
from fleetgauge.operators.skew import look_up
from fleetgauge.sources.workspace import checkpoint_frame


def with_resource_name(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Replace the ``resource`` column with its ``database_id`` and a human-readable ``resource_name``.

    The object is resolved by object id, then partition, then page, using the first match.
    """
    parsed = checkpoint_frame(
        df.withColumns(resources.parse_resource_ids("resource")).drop("resource")
    )
    catalog_ids = objects.select(*OBJECT, F.col("object_id").alias("known_id"))
    validated = look_up(
        with_page_owner(parsed, objects), catalog_ids, OBJECT, parsed.columns
    )
    validated = validated.withColumn("object_id", F.col("known_id"))
    resolved = with_owning_object(
        validated, objects, "hobt_id", otherwise="page_owner_id"
    )
    resource_name = F.coalesce(
        format_template("{}.{}", "owner.schema_name", "owner.object_name"),
        format_template("[{}]", "metadata_resource"),
        F.when(
            F.col("database_id") == resources.TEMPDB_ID, "[tempdb object]"
        ).otherwise("[N/A]"),
    )
    return resolved.select(
        *df.drop("resource").columns,
        "database_id",
        resource_name.alias("resource_name")
    )


def _blocked_tasks(requests: DataFrame) -> DataFrame:
    tasks = requests.where(is_blocked()).select(
        *REQUEST, F.inline(select_task_fields("task_id", "wait_ms", "resource"))
    )
    return tasks.where(resources.is_reportable("resource")).distinct()


def blocked_resources(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Aggregate blocked task counts and wait time per table or other resource."""
    return (
        with_resource_name(
            _blocked_tasks(requests).select(
                *SERVER, "sampled_at", "wait_ms", "resource"
            ),
            objects,
        )
        .groupBy(*DATABASE, "resource_name")
        .agg(
            F.count("*").alias("waiting_tasks"),
            F.count_distinct("sampled_at").alias("samples"),
            F.sum(null_to_zero("wait_ms")).alias("wait_ms"),
        )
    )


def blocked_resource_ids(requests: DataFrame) -> DataFrame:
    """Aggregate blocked task waits per object, partition or page. Shows hot pages and needs no catalog lookup."""
    resource_ids = resources.parse_resource_ids("resource")
    return (
        _blocked_tasks(requests)
        .withColumns(resource_ids)
        .groupBy(*SERVER, *resource_ids)
        .agg(
            F.count("*").alias("waiting_tasks"),
            F.sum(null_to_zero("wait_ms")).alias("wait_ms"),
        )
    )


def lock_wait_details(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Return lock waits where the task and its request report the same blocker, with the lock's ids and object."""
    task_fields = select_task_fields(
        "task_id", "wait_type", "blocking_session_id", "resource"
    )
    blocked = requests.where(is_blocked()).withColumnRenamed(
        "blocking_session_id", "blocker"
    )
    tasks = blocked.select(*REQUEST, "blocker", F.inline(task_fields))
    lock_waits = tasks.where(
        is_lock_wait("wait_type") & (F.col("blocking_session_id") == F.col("blocker"))
    )
    lock_ids = resources.parse_lock_wait_ids("resource")
    parsed = (
        lock_waits.select(*REQUEST, "task_id", "resource")
        .distinct()
        .withColumns(lock_ids)
    )
    return with_owning_object(parsed, objects, "hobt_id").select(
        *REQUEST, "task_id", *lock_ids, "owner.schema_name", "owner.object_name"
    )
