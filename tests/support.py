"""Test helpers for writing input data and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.store import Store


@dataclass(frozen=True)
class Landing:
    """A landing directory with one Parquet dataset per source table."""

    path: Path

    @classmethod
    def empty(cls, path: Path) -> "Landing":
        for name in SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)
        return cls(path)

    @property
    def folder(self) -> str:
        return str(self.path)

    def land(self, **tables: Iterable[dict]) -> str:
        """Append one Parquet file to each named table and return the landing path. Omitted columns are null."""
        for name, rows in tables.items():
            table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
            # Write to a hidden file and rename it, so that a running stream never reads a partial file.
            temp_path = self.path / f"{name}.parquet" / ".unfinished"
            pq.write_table(table, temp_path)
            temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
        return self.folder

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path / f"{name}.parquet").to_pylist()

    def query(self, sql: str) -> duckdb.DuckDBPyRelation:
        connection = duckdb.connect()
        for name, schema in SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            connection.register(
                name, pq.read_table(self.path / f"{name}.parquet", schema=arrow_schema)
            )
        return connection.sql(sql)


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(_normalize_value, rows))


def assert_rows(df: DataFrame, columns: str, expected: Iterable) -> None:
    """Assert that the given columns hold exactly the expected rows, in any order. Pass scalars for a single column."""
    column_names = columns.split()
    rows = df.select(column_names).collect()
    assert to_multiset(
        rows if len(column_names) > 1 else (row[0] for row in rows)
    ) == to_multiset(expected)


def assert_matches_sql(df: DataFrame, landing: Landing, sql: str) -> int:
    """Assert that the DataFrame's columns and rows match the DuckDB query result, and return the row count."""
    expected = landing.query(sql)
    rows = df.collect()
    assert df.columns == expected.columns
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    return len(rows)


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check(name)`` concurrently for each selected test that uses this fixture, and return the futures by name.

    Query planning dominates the runtime of small jobs, so running them concurrently is much faster than sequentially.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


def local_path(store: Store, table: str, *parts: str) -> Path:
    return Path(urlparse(store.folder_of(table)).path, *parts)


def read_script(store: Store, table: str, *subdirs: str) -> str:
    """Read an exported script by concatenating its part files in filename order."""
    return "".join(
        part.read_text()
        for part in sorted(local_path(store, table, *subdirs).glob("part-*"))
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def _run_and_get_job_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggered. Each shuffle counts as one job."""
    return len(_run_and_get_job_ids(spark, action))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from storage."""
    sc = spark.sparkContext
    jobs = map(sc.statusTracker().getJobInfo, _run_and_get_job_ids(spark, action))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
