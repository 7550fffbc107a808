import os
from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm.byte_pairs import Vocabulary
from fleetgauge.llm.corpus import with_arrow_batch_size
from tests.llm.brute_force import build_tokenizer
from tests.llm.corpora import Corpus, by_id, generate_prose, sha256


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [generate_prose(seed, 100) for seed in range(300)]
    uppercase = [generate_prose(seed, 100).upper() for seed in range(300, 340)]
    benchmark_text = generate_prose(500, 30)
    prefix = generate_prose(501, 40)
    # The password is a dummy test value.
    dirty = [
        None,
        "too short",
        clean[0],
        f"{clean[1]} and more",
        f"{generate_prose(502, 50)} {benchmark_text}",
        f"{prefix} password=abcd1234",
    ]
    texts = [*clean, *uppercase, *dirty]
    corpus = Corpus.write(
        tmp_path,
        documents=[
            {"doc_id": i, "text": text, "lang": "en"} for i, text in enumerate(texts)
        ],
        labels=[{"doc_id": i, "quality": int(i < 300)} for i in range(330)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    expected_texts = {**dict(enumerate(clean)), len(texts) - 1: f"{prefix} [REDACTED]"}
    encode = build_tokenizer(Vocabulary.load()).encode_ordinary
    expected = {
        doc_id: (encode(text), sha256(text)) for doc_id, text in expected_texts.items()
    }
    assert (
        by_id(corpus_pipeline.run(spark, corpus.folder), "ids", "decoded_sha256")
        == expected
    )


def test_no_stage_truncates_long_texts(spark, tmp_path):
    long_texts = [generate_prose(seed, 40_000) for seed in range(4)]
    benchmark_text = generate_prose(500, 30)
    # The password is a dummy test value.
    texts = [
        f"{long_texts[0]} password=abcd1234",
        f"{long_texts[0]} and more",
        f"{long_texts[0]} {long_texts[1]}",
        f"{long_texts[2]} {benchmark_text}",
        f"{long_texts[3]} {'again ' * 30_000}",
    ]
    corpus = Corpus.write(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    encode = build_tokenizer(Vocabulary.load()).encode_ordinary
    expected = {
        i: (len(encode(text)), sha256(text))
        for i, text in {0: f"{long_texts[0]} [REDACTED]", 2: texts[2]}.items()
    }
    assert (
        by_id(corpus_pipeline.run(spark, corpus.folder), "n_tokens", "decoded_sha256")
        == expected
    )


def test_all_stages_share_one_python_worker_pool(spark, tmp_path, monkeypatch):
    names = "JaccardJoin", "find_leaks", "redact_secrets", "encode_documents"
    operators = {name: Mock(wraps=getattr(corpus_pipeline, name)) for name in names}
    for name, operator in operators.items():
        monkeypatch.setattr(corpus_pipeline, name, operator)
    corpus = Corpus.write(
        tmp_path,
        documents=[{"doc_id": 1, "text": generate_prose(1, 100)}],
        benchmark=[{"item_id": 1, "text": generate_prose(2, 30)}],
    )
    assert corpus_pipeline.run(spark, corpus.folder).count() == 1
    inputs = [arg for operator in operators.values() for arg in operator.call_args.args]
    # Workers in a pool are forked from the same process, so the parent PID identifies the pool.
    parent_pid_udf = F.udf(lambda: os.getppid(), "long")
    assert (
        len(
            {
                arg.select(parent_pid_udf()).first()
                for arg in inputs
                if isinstance(arg, DataFrame)
            }
        )
        == 1
    )


def test_tokenize_uses_one_python_worker_per_task(spark):
    def get_worker_pid(batches):
        return (pa.record_batch({"pid": [os.getpid()]}) for _ in batches)

    session = spark.newSession()
    text = generate_prose(1, 100)
    documents_df = session.range(0, 3, 1, 1).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    ids = build_tokenizer(Vocabulary.load()).encode_ordinary(text)
    assert by_id(
        corpus_pipeline.tokenize(session, documents_df, ""), "ids"
    ) == dict.fromkeys(range(3), ids)
    # Idle workers are reused round-robin, so an extra worker would show up as a second PID.
    assert (
        len(
            {
                with_arrow_batch_size(documents_df)
                .mapInArrow(get_worker_pid, "pid long")
                .collect()[0]
                for _ in range(4)
            }
        )
        == 1
    )
