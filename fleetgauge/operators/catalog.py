"""Resolve object ids, partitions and pages to catalog objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import project_array_fields
from fleetgauge.functions.text import format_template
from fleetgauge.keys import BATCH, DATABASE, OBJECT
from fleetgauge.operators.skew import look_up

USER_TABLE = "U"

# Page ranges are matched in blocks of 2**12, 2**17, ... pages.
_SMALLEST_BLOCK_BITS = 12
_BLOCK_STEP_BITS = 5


def user_tables(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("object_type") == USER_TABLE)


def qualified_name() -> Column:
    return format_template("{}.{}", "schema_name", "object_name")


def schemas(objects: DataFrame) -> DataFrame:
    """Return the id and name of each schema that contains at least one object."""
    return objects.groupBy(*DATABASE, "schema_id").agg(
        F.min("schema_name").alias("schema_name")
    )


def with_module(
    df: DataFrame, objects: DataFrame, row_key: list[str] = BATCH
) -> DataFrame:
    """Add ``module``, the 'schema.object' name for ``database_id`` and ``object_id``. ``row_key`` identifies a row."""
    return look_up(
        df, objects.select(*OBJECT, qualified_name().alias("module")), OBJECT, row_key
    )


def with_owning_object(
    df: DataFrame,
    objects: DataFrame,
    *partition_id_cols: str,
    otherwise: str | None = None
) -> DataFrame:
    """Add ``owner``: the object matching ``object_id``, falling back to the lowest object id with the row's partition.

    ``partition_id_cols`` are the columns that may identify a partition: ``hobt_id``, ``allocation_unit_id`` or both.
    ``otherwise`` is a fallback object id column for rows with neither an object id nor a matching partition.
    ``owner`` holds the schema name, the object name and ``index_names``, a map from index id to name.
    ``partition_index_id`` is the index id of the matched partition.
    """
    join_keys = [*DATABASE, "_id_kind", "_id"]
    partitions = (
        objects.select(
            *OBJECT,
            F.inline(
                project_array_fields("partition_list", "index_id", *partition_id_cols)
            )
        )
        .select("*", F.posexplode(F.array(*partition_id_cols)).alias("_id_kind", "_id"))
        .groupBy(join_keys)
        .agg(
            F.min("object_id").alias("_owner_id"),
            F.min_by("index_id", "object_id").alias("partition_index_id"),
        )
    )
    id_kind = F.coalesce(
        *[
            F.when(F.isnotnull(name), position)
            for position, name in enumerate(partition_id_cols)
        ]
    )
    keyed = df.withColumns({"_id_kind": id_kind, "_id": F.coalesce(*partition_id_cols)})
    with_owner_id = look_up(keyed, partitions, join_keys, df.columns)
    with_owner_id = with_owner_id.withColumn(
        "_owner_id", F.coalesce("object_id", "_owner_id", otherwise or F.lit(None))
    )

    index_names = F.map_from_arrays("index_list.index_id", "index_list.name").alias(
        "index_names"
    )
    owner_names = objects.select(
        *DATABASE,
        F.col("object_id").alias("_owner_id"),
        "schema_name",
        "object_name",
        index_names
    )
    owner = F.struct("schema_name", "object_name", "index_names").alias("owner")
    enriched = look_up(with_owner_id, owner_names, [*DATABASE, "_owner_id"], df.columns)
    return enriched.select(*df.columns, "partition_index_id", owner)


def with_page_owner(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``page_owner_id``, the lowest object id whose partition covers the row's ``file_id`` and ``page_no``.

    Comparing each page with every range in its file would be quadratic, so this uses a binned range join. Each range
    is exploded into the few blocks it overlaps, at a block size chosen from its length, and each page joins to one
    block of each size.
    """
    page_key = [*DATABASE, "file_id", "page_no"]
    block_bits = range(_SMALLEST_BLOCK_BITS, 64, _BLOCK_STEP_BITS)

    pages = (
        df.select(page_key)
        .dropna()
        .distinct()
        .withColumn("bits", F.explode(F.lit(list(block_bits))))
    )
    pages = pages.withColumn("block", F.expr("shiftright(page_no, bits)"))

    extents = project_array_fields(
        "partition_list", "file_id", "first_page", "last_page"
    )
    ranges = objects.select(*OBJECT, F.inline(extents))
    length = F.col("last_page") - F.col("first_page")
    best_fit_bits = F.coalesce(
        *[
            F.when(F.shiftright(length, bits) < 2**_BLOCK_STEP_BITS, bits)
            for bits in block_bits
        ]
    )
    blocks = F.expr(
        "explode(sequence(shiftright(first_page, bits), shiftright(last_page, bits)))"
    )
    ranges = (
        ranges.where(length >= 0)
        .withColumn("bits", best_fit_bits)
        .withColumn("block", blocks)
    )

    owners = (
        pages.join(ranges, [*DATABASE, "file_id", "bits", "block"])
        .where("page_no BETWEEN first_page AND last_page")
        .groupBy(page_key)
        .agg(F.min("object_id").alias("page_owner_id"))
    )
    return look_up(df, owners, page_key, df.columns)
