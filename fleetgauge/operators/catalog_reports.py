"""Reports on the fleet's catalogs: queue depths, script lines and schema drift between copies of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import entries, project_array_fields
from fleetgauge.functions.numbers import list_sum
from fleetgauge.functions.text import format_template
from fleetgauge.keys import DATABASE, OBJECT
from fleetgauge.operators.catalog import user_tables
from fleetgauge.operators.ddl import CLUSTERED_INDEX_ID
from fleetgauge.operators.skew import join_aggregate, with_row_number

# A table is treated as a message queue if a reader procedure matching this name template exists.
QUEUE_READER_TEMPLATE = "PeekPriorityMessage_{}_V6"

COLUMN_ATTRIBUTES = (
    "name",
    "data_type",
    "max_length",
    "num_precision",
    "num_scale",
    "is_nullable",
)


def queue_depths(
    objects: DataFrame, reader_template: str = QUEUE_READER_TEMPLATE
) -> DataFrame:
    """Return each queue table's depth (its clustered index row count), ranked in descending order per database."""
    readers = objects.where("object_type = 'P'").select(
        *DATABASE, F.lower("object_name").alias("reader")
    )
    partitions = project_array_fields("partition_list", "index_id", "row_count")
    clustered = F.filter(
        partitions, lambda partition: partition.index_id == CLUSTERED_INDEX_ID
    )
    tables = user_tables(objects).select(
        *OBJECT,
        F.col("object_name").alias("queue_name"),
        list_sum(clustered.getField("row_count")).alias("depth"),
        F.lower(format_template(reader_template, "object_name")).alias("reader"),
    )
    queues = (
        tables.where("depth IS NOT NULL")
        .join(readers, [*DATABASE, "reader"], "left_semi")
        .drop("reader")
    )
    return with_row_number(queues, DATABASE, [F.desc("depth"), "object_id"])


def script_lines(objects: DataFrame) -> DataFrame:
    """Split each stored script into numbered lines. Only CRLF ends a line, and empty lines are kept."""
    lines = objects.select(
        *OBJECT, F.posexplode(F.split("module_text", "\r\n")).alias("place", "line")
    )
    return lines.selectExpr(*OBJECT, "place + 1 AS line_no", "line")


def schema_drift(objects: DataFrame) -> DataFrame:
    """Return the columns in which a table differs from its most common definition across the fleet.

    To avoid pairwise comparisons, definitions are counted and each copy is compared only with the most common one.
    """
    path_cols = ["database_name", "schema_name", "object_name"]
    definition = F.sort_array(
        entries(project_array_fields("column_list", *COLUMN_ATTRIBUTES))
    ).alias("definition")
    copies = user_tables(objects).select(
        *OBJECT, *[F.lower(part).alias(part) for part in path_cols], definition
    )
    baselines = (
        copies.groupBy(*path_cols, "definition")
        .agg(F.count("*").alias("holders"), F.min(F.struct(*OBJECT)).alias("first"))
        .groupBy(path_cols)
        .agg(
            F.min_by("definition", F.struct(-F.col("holders"), "first")).alias("norm"),
            F.sum("holders").alias("copies"),
            F.max("holders").alias("norm_copies"),
        )
    )

    def diff_columns(left: str, right: str) -> Column:
        return F.array_except(left, right).getField("name")

    def has_column(definition_col: str) -> Column:
        return F.array_contains(f"{definition_col}.name", F.col("column_name"))

    drifted_columns = F.array_union(
        diff_columns("definition", "norm"), diff_columns("norm", "definition")
    )
    change_type = (
        F.when(~has_column("norm"), "added")
        .when(~has_column("definition"), "missing")
        .otherwise("changed")
    )
    return (
        join_aggregate(copies, baselines.where("norm_copies < copies"), path_cols)
        .where("definition != norm")
        .withColumn("column_name", F.explode(drifted_columns))
        .withColumns(
            {"table_path": F.concat_ws(".", *path_cols), "change": change_type}
        )
        .select(*OBJECT, "column_name", "table_path", "change", "copies", "norm_copies")
    )
