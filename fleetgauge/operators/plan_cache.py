"""Plan cache reports: the cost of cached statements, and which statements the sampled requests were running."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import project_array_fields, aggregate_array_by_key
from fleetgauge.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    integer_divide,
    safe_divide,
    multiply_as_decimal,
)
from fleetgauge.functions.statements import (
    extract_statement_or_batch,
    statement,
    text_class,
)
from fleetgauge.functions.text import equals_ignore_case
from fleetgauge.functions.times import milliseconds_between
from fleetgauge.keys import BATCH, REQUEST, SERVER, STATEMENT
from fleetgauge.operators.catalog import with_module
from fleetgauge.operators.skew import with_row_number

_STATEMENT_KEY = ("plan_handle", "start_offset", "end_offset")


def statement_stat(field: str) -> Column:
    """Return ``field`` from the ``query_stats`` entry matching the row's plan handle and offsets, or null if none matches."""
    stats = project_array_fields("query_stats", *_STATEMENT_KEY, field)

    def matches_statement_key(entry: Column) -> Column:
        same_plan, same_start, same_end = (
            entry[name] == F.col(name) for name in _STATEMENT_KEY
        )
        return same_start & same_end & same_plan

    return F.get(F.filter(stats, matches_statement_key), 0).getField(field)


def batch_plan() -> Column:
    """Return the batch-level query plan in ``plans`` that matches the row's plan handle."""
    return F.get(
        F.filter("plans", lambda plan: plan.plan_handle == F.col("plan_handle")), 0
    ).getField("query_plan")


def avg_duration_ms() -> Column:
    """Return the average elapsed time of the row's statement, in milliseconds."""
    return integer_divide(
        integer_divide(
            statement_stat("total_elapsed_time"), statement_stat("execution_count")
        ),
        1000,
    )


def request_plans(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Join requests to their cached plans and flag those that have exceeded their statement's average duration."""
    running = (
        requests.where("sql_handle IS NOT NULL")
        .select(*REQUEST, "sql_handle", *_STATEMENT_KEY, "start_time")
        .distinct()
    )
    requests_with_plans = running.join(
        batches.select(*BATCH, "plans", "query_stats"), BATCH, "left"
    ).select(
        *REQUEST,
        statement_stat("statement_plan").alias("statement_plan"),
        batch_plan().alias("query_plan"),
        milliseconds_between("start_time", "sampled_at").alias("elapsed_ms"),
        avg_duration_ms().alias("avg_elapsed_ms"),
    )
    status = F.when(F.isnotnull("statement_plan"), "statement").when(
        F.isnotnull("query_plan"), "batch"
    )
    return requests_with_plans.select(
        *REQUEST,
        status.otherwise("missing").alias("plan_status"),
        *requests_with_plans.drop(*REQUEST).columns,
        (F.col("elapsed_ms") > F.col("avg_elapsed_ms")).alias("is_overrunning"),
    )


def sampled_statement_texts(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the request samples for each statement. Samples are aggregated first, so each text is extracted only once."""
    location_cols = ["sql_handle", "start_offset", "end_offset"]
    samples = (
        requests.where("sql_handle IS NOT NULL")
        .select(*REQUEST, *location_cols)
        .distinct()
        .groupBy(*SERVER, *location_cols)
    )
    samples = samples.agg(
        F.count("*").alias("sightings"), F.max("sampled_at").alias("last_seen")
    )
    return (
        samples.join(
            batches.select(*BATCH, "batch_text").where("batch_text IS NOT NULL"), BATCH
        )
        .groupBy(
            *SERVER,
            text_class().alias("text_class"),
            extract_statement_or_batch().alias("sql_text"),
        )
        .agg(
            F.sum("sightings").alias("sightings"), F.max("last_seen").alias("last_seen")
        )
    )


def top_queries(
    batches: DataFrame, objects: DataFrame, top: int = 10, database: str | None = None
) -> DataFrame:
    """Return the union of each server's ``top`` cached statements by CPU and its ``top`` by logical reads."""
    if top < 1:
        raise ValueError(f"top must be at least 1, not {top}")
    if database is not None:
        batches = batches.where(equals_ignore_case("database_name", database))
    metric_cols = (
        "execution_count",
        "total_logical_reads",
        "total_worker_time",
        "total_elapsed_time",
    )
    stats = batches.select(
        *BATCH,
        F.inline(project_array_fields("query_stats", *_STATEMENT_KEY, *metric_cols)),
    )

    def get_top_by(metric_col: str, rank_col: str) -> DataFrame:
        """Return each server's top rows by a metric. The row number filter lets each task drop the rest before the shuffle."""
        rank_window = Window.partitionBy(SERVER).orderBy(
            F.desc(metric_col), "sql_handle", *_STATEMENT_KEY
        )
        return stats.withColumn(rank_col, F.row_number().over(rank_window)).where(
            F.col(rank_col) <= top
        )

    ranked = get_top_by("total_worker_time", "cpu_rank").unionByName(
        get_top_by("total_logical_reads", "reads_rank"), True
    )
    top_statements = ranked.groupBy(*STATEMENT, *metric_cols).agg(
        *[F.max(name).alias(name) for name in ("cpu_rank", "reads_rank")]
    )
    duration = integer_divide("total_elapsed_time", 1_000_000)
    return with_module(
        top_statements.join(batches.drop("query_stats"), BATCH), objects
    ).select(
        *STATEMENT,
        "cpu_rank",
        "reads_rank",
        "database_name",
        "module",
        statement().alias("statement"),
        batch_plan().alias("query_plan"),
        F.col("execution_count").alias("executions"),
        F.col("total_logical_reads").alias("total_reads"),
        F.col("total_worker_time").alias("total_cpu"),
        duration.alias("duration_s"),
        integer_divide("total_logical_reads", "execution_count").alias("avg_reads"),
        integer_divide("total_worker_time", "execution_count").alias("avg_cpu"),
        integer_divide(duration, "execution_count").alias("avg_duration_s"),
    )


def cached_statement_search(
    batches: DataFrame, objects: DataFrame, search_text: str
) -> DataFrame:
    """Return cached statements containing ``search_text`` (a case-insensitive literal match), with their cost metrics."""

    def contains_text(column: Column) -> Column:
        return F.contains(F.lower(column), F.lower(F.lit(search_text)))

    candidates = batches.where(~F.col("encrypted") & contains_text(F.col("batch_text")))
    matches = (
        candidates.select("*", F.inline("query_stats"))
        .drop("query_stats")
        .withColumn("statement", statement())
    )
    matches = matches.where(contains_text(F.col("statement"))).withColumn(
        "query_plan", batch_plan()
    )
    avg_ms_divisor = multiply_as_decimal("execution_count", 1000)
    return with_module(matches, objects).select(
        *STATEMENT,
        "statement",
        "batch_text",
        "query_plan",
        "database_name",
        "module",
        "recompiles",
        "execution_count",
        "total_logical_reads",
        "total_logical_writes",
        F.expr("total_elapsed_time - total_worker_time AS total_wait_time"),
        integer_divide("total_worker_time", 1000).alias("total_cpu_ms"),
        integer_divide("last_elapsed_time", 1000).alias("last_duration_ms"),
        safe_divide("total_worker_time", avg_ms_divisor, "decimal(19,4)").alias(
            "avg_cpu_ms"
        ),
        safe_divide("total_elapsed_time", avg_ms_divisor, "decimal(19,4)").alias(
            "avg_duration_ms"
        ),
        safe_divide(
            F.expr("total_logical_reads + total_logical_writes"),
            "execution_count",
            "decimal(19,4)",
        ).alias("avg_io"),
        "creation_time",
        "last_execution_time",
    )


def plan_regressions(
    batches: DataFrame, objects: DataFrame, factor: float = 2
) -> DataFrame:
    """Return statements whose latest plan uses over ``factor`` times the average CPU of their cheapest earlier plan.

    A statement's plans are nested in its batch's row and compared within that row, so only regressions are shuffled.
    """
    if factor < 1:
        raise ValueError(f"factor must be at least 1, not {factor}")

    def summarise_plan(entry: Column) -> Column:
        """Build a plan struct whose field order makes it sort by average CPU, then by plan handle."""
        avg_cpu = integer_divide(entry.total_worker_time, entry.execution_count).alias(
            "avg_cpu"
        )
        plan_fields = [
            entry[name].alias(name)
            for name in (*_STATEMENT_KEY, "creation_time", "statement_plan")
        ]
        return F.struct(
            avg_cpu, *plan_fields, entry.execution_count.alias("executions")
        )

    def get_latest_and_baseline(plans: Column) -> Column:
        latest_time = F.array_max(plans.creation_time)
        by_handle = F.transform(
            plans, lambda plan: F.struct(plan.plan_handle, plan.alias("plan"))
        )
        latest_plan = F.array_min(
            F.filter(by_handle, lambda entry: entry.plan.creation_time == latest_time)
        ).plan
        baseline_plan = F.array_min(
            F.filter(plans, lambda plan: plan.creation_time < latest_time)
        )
        return F.struct(latest_plan.alias("newest"), baseline_plan.alias("earlier"))

    fields = (
        *_STATEMENT_KEY,
        "creation_time",
        "statement_plan",
        "execution_count",
        "total_worker_time",
    )
    stats = project_array_fields("query_stats", *fields)
    plans = F.transform(
        F.filter(stats, lambda entry: entry.creation_time.isNotNull()), summarise_plan
    )
    plan_pairs = batches.select(
        "*",
        F.inline(
            aggregate_array_by_key(
                plans, ["start_offset", "end_offset"], get_latest_and_baseline
            )
        ),
    )
    regressions = plan_pairs.where(
        F.col("newest.avg_cpu")
        > F.col("earlier.avg_cpu").cast(EXACT_DECIMAL_TYPE) * Decimal(str(factor))
    )
    detail_cols = "plan_handle", "avg_cpu", "executions", "statement_plan"
    enriched = with_module(regressions, objects).select(
        *BATCH,
        "newest.start_offset",
        "newest.end_offset",
        "database_name",
        "module",
        "batch_text",
        *[f"newest.{name}" for name in detail_cols],
        *[F.col(f"earlier.{name}").alias(f"earlier_{name}") for name in detail_cols],
        F.expr("(newest.avg_cpu - earlier.avg_cpu) * newest.executions AS excess_cpu"),
    )
    regressed_statements = enriched.withColumn(
        "batch_text", statement()
    ).withColumnRenamed("batch_text", "statement")
    return with_row_number(
        regressed_statements,
        SERVER,
        [F.desc("excess_cpu"), "sql_handle", "start_offset", "end_offset"],
    )
