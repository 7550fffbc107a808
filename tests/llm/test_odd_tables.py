"""Test every operator and pipeline stage against empty tables, nulls, duplicates and column name collisions."""

import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetgauge.llm import queries
from fleetgauge.llm.corpus import deduplicate_by_id, read_table
from tests.llm.corpora import SCHEMAS, Corpus, generate_prose, table
from tests.support import (
    assert_rows,
    to_multiset,
    executed_plan,
    run_cases_concurrently,
)

EVERY_ROW = [None, None, 1, 1, 2, 2, 3, 4, 5]
EVERY_ID = [1, 2, 3, 4, 5]
EXPECTED_IDS_BY_JOB = {
    queries.quality_rules: EVERY_ROW,
    queries.personal_data: EVERY_ROW,
    queries.license_scan: EVERY_ID,
    queries.byte_pair_round_trip: EVERY_ROW,
    queries.jaccard_groups: EVERY_ID,
    queries.secret_scan: EVERY_ROW,
    queries.benchmark_leaks: EVERY_ID,
    queries.balanced_shards: EVERY_ID,
    queries.repeated_strings: EVERY_ID,
    queries.quality_scores: EVERY_ROW,
    queries.infilling_examples: EVERY_ROW,
    corpus_pipeline.drop_low_quality: [1, 2, 5],
    corpus_pipeline.drop_near_duplicates: [1, 2, 3, 4],
    corpus_pipeline.drop_contaminated: [1, 3, 4, 5],
    corpus_pipeline.mask_secrets: EVERY_ROW,
    corpus_pipeline.tokenize: EVERY_ROW,
}
JOBS = {job.__name__: job for job in EXPECTED_IDS_BY_JOB}
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def result_ids(spark, corpus, name):
    job = JOBS[name]
    documents_df = read_table(spark, corpus.folder, "documents")
    result_df = (
        job(spark, documents_df, corpus.folder)
        if job in STAGES
        else job(spark, corpus.folder)
    )
    if job in STAGES[:-1]:
        assert result_df.dtypes == documents_df.dtypes
    return [row.doc_id for row in result_df.collect()]


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_cases_concurrently(
        request,
        partial(result_ids, spark, Corpus.write(tmp_path_factory.mktemp("empty"))),
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, tmp_path_factory):
    """Run the jobs on edge-case rows, adding a column per quoted name in the operators' source to force collisions."""
    texts = [
        None,
        generate_prose(9, 40),
        generate_prose(1, 40),
        generate_prose(1, 40),
        None,
        generate_prose(2, 40),
        None,
        "",
        generate_prose(1, 40),
    ]
    corpus = Corpus.write(
        tmp_path_factory.mktemp("odd"),
        labels=[
            {},
            {"doc_id": 1, "quality": 1},
            {"doc_id": 1, "quality": 1},
            {"doc_id": 2},
            {"quality": 0},
        ],
        benchmark=[
            {},
            {"item_id": 1},
            {"text": generate_prose(2, 20)},
            {"text": generate_prose(2, 20)},
        ],
    )
    documents = table(
        "documents",
        ({"doc_id": doc_id, "text": text} for doc_id, text in zip(EVERY_ROW, texts)),
    )
    source_code = "".join(
        path.read_text() for path in Path(queries.__file__).parent.glob("*.py")
    )
    for column_name in sorted(
        set(re.findall(r'"([a-z_]+)"', source_code)) - set(SCHEMAS["documents"])
    ):
        documents = documents.append_column(
            column_name, pa.array(["clash"] * len(texts))
        )
    pq.write_table(documents, corpus.path / "documents.parquet")
    return run_cases_concurrently(request, partial(result_ids, spark, corpus))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("name", JOBS)
def test_handles_nulls_duplicates_and_column_collisions(on_odd_tables, name):
    assert to_multiset(on_odd_tables[name].result()) == to_multiset(
        EXPECTED_IDS_BY_JOB[JOBS[name]]
    )


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 1, None),
        ("p", 2, None),
        ("q", 2, None),
        ("n", None, "c"),
    ]
    deduplicated_df = deduplicate_by_id(
        spark.createDataFrame(rows, "note string, doc_id long, text string")
    )
    assert deduplicated_df.columns == ["note", "doc_id", "text"]
    assert_rows(deduplicated_df, "note doc_id text", [("y", 1, "b"), ("q", 2, None)])


@pytest.mark.parametrize(
    "query",
    [queries.byte_pair_round_trip, queries.secret_scan, queries.infilling_examples],
)
def test_per_document_queries_do_not_shuffle(spark, tmp_path, query):
    corpus = Corpus.write(tmp_path, documents=[{"doc_id": 1, "text": "word"}])
    plan_nodes = re.findall(
        r"(?m)^[ :]*[+:]- (?:\*\(\d+\) )?(\w+)",
        executed_plan(query(spark, corpus.folder)),
    )
    assert "FileScan" in plan_nodes
    assert not any("Exchange" in node for node in plan_nodes)
