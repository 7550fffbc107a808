from collections import Counter
from itertools import accumulate, pairwise

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    frame_documents,
    restore_original_texts,
)
from fleetgauge.llm.text_frames import FrameCodec, Framed, encode_frames, decode_frames
from tests.llm.corpora import EDGE_CASE_TEXTS, Corpus, by_id, make_documents_df, sha256
from tests.support import assert_matches_sql

TEXTS = st.text("<PS>é😀", max_size=30)


def decompress_frames(framed):
    return [zstandard.decompress(frame).decode() for frame in framed.frames]


def reference_example(doc_id, text, infilling):
    digest = sha256(f"{infilling.seed}:{doc_id}")
    first_hash, second_hash, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in infilling.sentinels)
        or sample_hash % 100 >= infilling.percent
    ):
        return "plain", None, None, text
    start, end = sorted(
        split_hash % (len(text) + 1) for split_hash in (first_hash, second_hash)
    )
    prefix, middle, suffix = map(
        str.__add__, infilling.sentinels, (text[:start], text[start:end], text[end:])
    )
    if order_hash % 100 < infilling.spm_percent:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 8), st.lists(st.integers(0, 30), max_size=4))
def test_frame_split_and_find_match_string_operations(text, frame_chars, offsets):
    codec, offsets = FrameCodec(), sorted(min(offset, len(text)) for offset in offsets)
    parts = codec.split(codec.pack(text, frame_chars), offsets)
    assert ["".join(decompress_frames(part)) for part in parts] == [
        text[a:b] for a, b in pairwise([0, *offsets, len(text)])
    ]
    joined = Framed.joining(parts)
    assert joined.ends == list(accumulate(map(len, decompress_frames(joined))))
    assert codec.sha256(joined.frames) == sha256(text)
    assert codec.find(joined, ["<P>", "é😀"]) == {
        substr: text.find(substr) for substr in ("<P>", "é😀") if substr in text
    }


def test_unsplit_frames_are_not_decompressed():
    codec = FrameCodec()
    frames, ends = codec.pack("abcdefghijkl", 3)
    # Deliberately corrupt these frames so that any attempt to decompress them fails.
    frames[0] = frames[2] = frames[3] = b"corrupted"
    prefix, middle, suffix = codec.split(Framed(frames, ends), [4, 9])
    assert (prefix.ends, middle.ends, suffix) == (
        [3, 4],
        [2, 5],
        Framed([b"corrupted"], [3]),
    )


def test_infilling_examples_match_reference_sql(spark, corpus):
    result_df = queries.infilling_examples(spark, corpus.folder)
    assert assert_matches_sql(result_df, corpus, queries_sql.INFILLING_EXAMPLES) == len(
        corpus.texts
    )


def test_handles_null_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, "no id"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (1, "another text"),
        (2, None),
    ]
    corpus = Corpus.write(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    result_df = queries.infilling_examples(spark, corpus.folder)
    assert assert_matches_sql(result_df, corpus, queries_sql.INFILLING_EXAMPLES) == len(
        rows
    )


@pytest.mark.parametrize(
    "infilling",
    [InfillingConfig(), InfillingConfig(3, 100, 30, ("<|pre|>", "<|middle|>", "§"))],
)
def test_examples_from_stored_frames_match_reference_and_round_trip(
    spark, tmp_path, infilling
):
    sentinel_edge_cases = [
        "<",
        "P>x<",
        "<<P<S<M",
        "M><",
        "a<S>b",
        "§",
        "x",
        "😀é<|pre|",
    ] * 15
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, *sentinel_edge_cases)]
    frame_documents(
        make_documents_df(spark, texts), infilling, frame_chars=5
    ).write.parquet(str(tmp_path / "framed"))
    examples_df = decode_frames(
        fill_in_middle(spark.read.parquet(str(tmp_path / "framed")), infilling)
    )
    expected = {
        doc_id: reference_example(doc_id, text, infilling)
        for doc_id, text in enumerate(texts)
    }
    assert (
        by_id(examples_df, "form", "prefix_chars", "middle_chars", "text") == expected
    )
    assert len(Counter(form for form, *_ in expected.values())) == 3
    assert any(middle_chars == 0 for _, _, middle_chars, _ in expected.values())
    reencoded_df = encode_frames(
        examples_df.select("doc_id", "form", "text"), frame_chars=7
    )
    assert by_id(
        decode_frames(restore_original_texts(reencoded_df, infilling)), "text"
    ) == dict(enumerate(texts))


def test_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text"), F.lit("clash").alias("frames")
    )
    assert decode_frames(encode_frames(invalid_df)).collect() == [("a�b",)]


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<S>"), ("ab", "bc", "x"), ("||", "a", "b"), ("", "a", "b")],
)
def test_rejects_sentinels_that_can_overlap(sentinels):
    with pytest.raises(ValueError, match="cannot overlap"):
        InfillingConfig(sentinels=sentinels)
