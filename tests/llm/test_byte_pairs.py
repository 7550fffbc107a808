import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.byte_pairs import MAX_SHORT_WORD_BYTES, Vocabulary, encode_documents
from fleetgauge.llm.corpus import ARROW_BATCH_SETTING, with_arrow_batch_size
from tests.llm.brute_force import build_tokenizer
from tests.llm.corpora import Corpus, by_id, make_documents_df, generate_prose, sha256
from tests.support import executed_plan, spark_settings

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus):
    encode = build_tokenizer(Vocabulary.load()).encode_ordinary
    ids = {doc_id: encode(text) for doc_id, text in corpus.texts.items()}
    expected = {
        key: (len(ids[key]), sha256(",".join(map(str, ids[key]))), sha256(text))
        for key, text in corpus.texts.items()
    }
    result_df = queries.byte_pair_round_trip(spark, corpus.folder)
    assert by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_encodes_special_characters_across_small_arrow_batches(spark):
    rng = random.Random(6)
    vocabulary = Vocabulary.load()
    parts = [*" \n\r\t\x00\x1c\x1f\x85 ᠎ 　﻿'sS1²½é́中😀", "'ll", "the", "  "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        ids = by_id(
            encode_documents(make_documents_df(spark, texts).coalesce(2), vocabulary),
            "ids",
        )
    assert ids == dict(
        enumerate(map(build_tokenizer(vocabulary).encode_ordinary, texts))
    )


def test_encodes_spaces_adjacent_to_whitespace_and_unicode_14_characters(spark):
    vocabulary = Vocabulary.load()
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    unicode_14_alphanumerics = ["\u0870", "\U00016ac0"]
    templates = "a {0}b", "a{0} b", "a  {0}  b", "a {0}", "{0}  ", "{0}'s"
    texts = [
        template.format(char)
        for char in whitespace_chars + unicode_14_alphanumerics
        for template in templates
    ]
    ids = by_id(
        encode_documents(make_documents_df(spark, texts).coalesce(1), vocabulary), "ids"
    )
    assert ids == dict(
        enumerate(map(build_tokenizer(vocabulary).encode_ordinary, texts))
    )


def test_token_ids_are_independent_of_block_size(spark):
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate([*SINGLE_BYTES, b"ab", b" ab", b"abab"])
        }
    )
    texts = ["", "abab ab " * 40, "", "ba", "ab abba", "b" * 50, ""]
    expected = dict(enumerate(map(build_tokenizer(vocabulary).encode_ordinary, texts)))
    for block_bytes in (1, 100, 10_000):
        encoded_df = encode_documents(
            make_documents_df(spark, texts).coalesce(1),
            vocabulary,
            block_bytes=block_bytes,
        )
        with spark_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
        ):
            assert by_id(encoded_df, "ids") == expected


def test_fold_and_heap_merges_respect_arbitrary_rank_order(spark):
    rng = random.Random(7)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate(SINGLE_BYTES + rng.sample(tokens, 40))
        }
    )
    sizes = [
        *range(1, 20),
        *range(MAX_SHORT_WORD_BYTES - 2, MAX_SHORT_WORD_BYTES + 3),
    ] * 10
    texts = ["".join(rng.choices("ab", k=size)) for size in sizes]
    ids = by_id(encode_documents(make_documents_df(spark, texts), vocabulary), "ids")
    assert ids == dict(
        enumerate(map(build_tokenizer(vocabulary).encode_ordinary, texts))
    )


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(SINGLE_BYTES)})

    def decode_ids(ids):
        return (
            vocabulary.decode(
                spark.range(1).select(F.lit(ids).cast("array<int>").alias("ids"))
            )
            .first()
            .decoded
        )

    assert [decode_ids([0xF0, 0x41, 0xFF]), decode_ids([]), decode_ids(None)] == [
        b"\xf0A\xff",
        b"",
        None,
    ]
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode_ids([256])


def test_vocabulary_requires_rank_for_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_with_arrow_batch_size_preserves_source_session_and_configured_size(spark):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_SETTING)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    df = with_arrow_batch_size(with_arrow_batch_size(session.range(2), "2m")).where(
        "id > 0"
    )
    assert list(
        map(
            df.sparkSession.conf.get,
            (ARROW_BATCH_SETTING, "spark.sql.shuffle.partitions"),
        )
    ) == ["2m", "3"]
    assert df.collect() == [(1,)]
    assert session.conf.get(ARROW_BATCH_SETTING, None) is None


def test_with_arrow_batch_size_inherits_current_session_config(spark, tmp_path):
    options = {
        "spark.checkpoint.dir": str(tmp_path),
        "corpus.changed": "old",
        "corpus.dropped": "old",
    }
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    with_arrow_batch_size(session.range(1))
    session.conf.set("corpus.changed", "new")
    session.conf.unset("corpus.dropped")
    conf = with_arrow_batch_size(session.range(1)).sparkSession.conf
    assert [conf.get(key, None) for key in options] == [str(tmp_path), "new", None]


def test_lookup_tables_are_not_inlined_in_plan_or_copied_into_rows(spark, tmp_path):
    corpus = Corpus.write(tmp_path, documents=[{"doc_id": 1, "text": "word"}])
    plan = executed_plan(queries.byte_pair_round_trip(spark, corpus.folder))
    assert len(plan) < 50_000
    assert "_constant_" not in plan


def test_single_worker_mode_matches_tiktoken_across_blocks_and_partitions(spark):
    session = spark.newSession()
    vocabulary = Vocabulary.load()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = ["", *(generate_prose(seed, 30) for seed in range(200))]
    encoded_df = encode_documents(
        make_documents_df(session, texts).repartition(3),
        vocabulary,
        4000,
        one_worker=True,
    )
    assert by_id(encoded_df, "ids") == dict(
        enumerate(map(build_tokenizer(vocabulary).encode_ordinary, texts))
    )
