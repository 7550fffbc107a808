"""Apply the kernels in ``graph_kernels`` to groups of rows. The caller must bound the size of each group."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.operators import graph_kernels

NODE_KEY = ["graph", "node"]
PATH_COUNT_TYPE = f"decimal({graph_kernels.PATH_DIGITS},0)"

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_kernels)


def apply_kernel_to_groups(
    df: DataFrame,
    kernel: Callable,
    fields: list[str],
    result_ddl: str,
    keys: Sequence[str] = ("graph",),
) -> DataFrame:
    """Run ``kernel`` on each group's ``fields`` and return the ``keys`` with the columns in ``result_ddl``.

    Many small groups are processed in a single Arrow batch.
    """
    groups = df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("links"))
    result_schema = StructType.fromDDL(result_ddl)
    solve = partial(graph_kernels.solve_batches, kernel, to_arrow_schema(result_schema))
    return groups.mapInArrow(
        solve, StructType([*groups.select(*keys).schema, *result_schema])
    )


def apply_kernel_to_blocks(
    df: DataFrame,
    kernel: Callable,
    fields: list[str],
    result_ddl: str,
    keys: Sequence[str],
) -> DataFrame:
    """Run ``kernel`` as ``apply_kernel_to_groups`` does, for groups that each fill a task.

    Explicit repartitioning prevents partitions from being coalesced by byte size, which underestimates the work.
    """
    result_schema = StructType.fromDDL(result_ddl)
    solve = graph_kernels.make_block_solver(
        kernel, fields, to_arrow_schema(result_schema)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        df.select(*keys, *fields)
        .toDF(*keys, *fields)
        .repartition(num_partitions, *keys)
    )
    return groups.groupBy(*keys).applyInArrow(
        solve, StructType([*groups.select(*keys).schema, *result_schema])
    )
