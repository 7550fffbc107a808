"""Small test corpora. All texts here are synthetic."""

import hashlib
import random
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é x\x85y \x00 😀😀 中文 é\n\n\nİ ß",
    "\x00" * 200,
    "\x00" * 120 + "end",
    "ab " * 400,
    "a" * 60_000,
    "1" * 30_000 + "." + "2-" * 30_000,
    generate_prose(-1, 60_000),
]


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: object
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = (
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    )
    return spark.createDataFrame(table("documents", rows))


def by_id(df: DataFrame, *columns: str) -> dict:
    """Collect columns into a dict keyed by ``doc_id`` (must be unique). Values are tuples, or scalars for one column."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


@dataclass(frozen=True)
class Corpus:
    """A folder containing the corpus tables as Parquet files."""

    path: Path

    @classmethod
    def write(cls, path: Path, **tables: Iterable[dict]) -> "Corpus":
        for name in SCHEMAS:
            pq.write_table(table(name, tables.get(name, [])), path / f"{name}.parquet")
        return cls(path)

    @property
    def folder(self) -> str:
        return str(self.path)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path / f"{name}.parquet").to_pylist()

    @property
    def texts(self) -> dict[int, str]:
        return {row["doc_id"]: row["text"] or "" for row in self.rows("documents")}

    def query(self, sql: str) -> duckdb.DuckDBPyRelation:
        connection = duckdb.connect()
        for name in ("documents", "embeddings"):
            if (self.path / f"{name}.parquet").exists():
                connection.register(name, pq.read_table(self.path / f"{name}.parquet"))
        return connection.sql(sql)
