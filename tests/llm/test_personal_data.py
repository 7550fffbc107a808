"""All names, addresses and numbers here are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.expressions import redact_spans
from fleetgauge.llm.labelers import FAMILY_NAMES, GIVEN_NAMES
from fleetgauge.llm.personal_data import (
    classify_spans,
    estimate_reliabilities,
    find_candidates,
    find_personal_data,
    train_span_model,
)
from tests.llm.corpora import Corpus, by_id, make_documents_df, sha256


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    total = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(text)))
    )
    return 13 <= len(digits(text)) <= 19 and total % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def expected_base_spans(text):
    rules = {
        kind: rule for kind, rule in BASE.items() if kind != "email" or "@" in text
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if BASE[kind][1](match[0])
    ]


def verify_and_get_extra_spans(spark, corpus):
    """Assert that each document's base spans are correct and return any additional spans."""
    result = by_id(
        queries.personal_data(spark, corpus.folder),
        *(f"n_{kind}" for kind in BASE),
        "base_sha256",
        "spans",
    )
    assert result.keys() == corpus.texts.keys()
    extra_spans = []
    for doc_id, text in corpus.texts.items():
        *summary, spans = result[doc_id]
        base_spans = expected_base_spans(text)
        assert summary == [
            *(sum(span.startswith(kind) for span in base_spans) for kind in BASE),
            sha256(",".join(base_spans)),
        ], text
        assert set(base_spans) <= set(spans.split(","))
        extra_spans += set(spans.split(",")) - {"", *base_spans}
    return extra_spans


def test_base_spans_match_brute_force_with_no_extra_spans_in_prose(spark, corpus):
    assert verify_and_get_extra_spans(spark, corpus) == []


def test_base_spans_in_fuzzed_and_match_dense_texts(spark, tmp_path):
    rng = random.Random(3)
    parts = "a@b.c _ @ . - + ( ) 0 1 255 256 0001 1.2.3.4 4111111111111111 4111-1111 +49 12345678 😀 é \n".split(
        " "
    )
    texts = ["".join(rng.choices([*parts, " "], k=25)) for _ in range(1500)]
    texts += ["é a@b.co 1.2.3.4," * 10_000, "x@y" + ".z" * 20_000, "1.2.3." + "9" * 30]
    verify_and_get_extra_spans(
        spark,
        Corpus.write(
            tmp_path, documents=[{"doc_id": i, "text": t} for i, t in enumerate(texts)]
        ),
    )


def test_classifier_adds_spans_supported_by_labelers(spark):
    cases = {
        "Dear John Smith, hello": "Dear #, hello",
        "😀 She was born on 1984-03-12.": "😀 She was born on #.",
        "Shipped on 2021-03-12.": None,
        "Call (212) 555-0147 or +1 (212) 555-0148.": "Call # or #.",
        "SSN: 219-09-9999": "SSN: #",
        "Order number 000-12-3456": None,
        "IBAN DE89 3704 0044 0532 0130 00.": "IBAN #.",
        "Code DE00 3704 0044 0532 0130 00.": None,
        "Write to jo [at] example [dot] org now": "Write to # now",
        "He lives at 12 Elm Street today": "He lives at # today",
        "Sie wohnt in der Hauptstraße 12, oben": "Sie wohnt in der #, oben",
        "See the General Public License, Blue Whale and Anna Anna Anna": None,
        "Invoice 4111111111111112, version 1.2.3.400": None,
    }
    documents_df = make_documents_df(spark, cases)
    detected_df = find_personal_data(documents_df).join(documents_df, "doc_id")
    redacted = by_id(
        detected_df.withColumn(
            "text", redact_spans(F.col("text"), F.col("spans"), "#")
        ),
        "text",
    )
    assert redacted == {
        i: expected or text for i, (text, expected) in enumerate(cases.items())
    }
    assert by_id(detected_df, "spans.kind")[3] == ["local_phone", "phone"]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(4)
    reliability = np.array([0.95, 0.85, 0.7, 0.55])
    y_true = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliability, y_true, -y_true) * (
        rng.random((50_000, 4)) < 0.6
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliability, abs=0.02)


PERSON_CONTEXTS = ["we spoke with", "a letter from", "my colleague", "and then"], [
    "said so",
    "who agreed",
    "smiled",
    ".",
]
NON_PERSON_CONTEXTS = ["we stayed at", "shares of", "the road to", "and then"], [
    "which closed",
    "reopened",
    "was sold",
    ".",
]


def generate_mentions(seed, count, listed_share):
    """Yield (text, span) mentions, with None for non-person spans. Unlisted names are random letters in both classes."""
    rng = random.Random(seed)
    for _ in range(count):
        is_person = rng.random() < 0.5
        words = ["".join(rng.choices("aeioubdgklmnprst", k=7)) for _ in range(2)]
        if rng.random() < listed_share:
            word_lists = (
                (GIVEN_NAMES, FAMILY_NAMES)
                if is_person
                else (words[0], "bank hotel museum")
            )
            words = [rng.choice(word_list.split()) for word_list in word_lists]
        before, after = map(
            rng.choice, PERSON_CONTEXTS if is_person else NON_PERSON_CONTEXTS
        )
        name = " ".join(words).title()
        start = len(before) + 1
        yield f"{before} {name} {after}", (
            (start, start + len(name)) if is_person else None
        )


def test_model_generalizes_to_unlisted_names_from_context(spark):
    train_df = make_documents_df(
        spark, (text for text, _ in generate_mentions(1, 2000, listed_share=0.3))
    )
    texts, true_spans = zip(*generate_mentions(2, 1000, listed_share=0))
    spans_df = classify_spans(
        find_candidates(make_documents_df(spark, texts)),
        train_span_model(find_candidates(train_df)),
    )
    predicted = {
        (doc_id, span.start, span.end)
        for doc_id, spans in by_id(spans_df, "spans").items()
        for span in spans
    }
    expected = {(doc_id, *span) for doc_id, span in enumerate(true_spans) if span}
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    assert precision >= 0.97
    assert recall >= 0.9


def test_duplicate_passages_do_not_bias_the_model(spark):
    texts = ["and then John Smith left"] * 500 + [
        "at Grand Hotel today",
        "and then Blue Whale left",
    ]
    kinds = by_id(find_personal_data(make_documents_df(spark, texts)), "spans.kind")
    assert [kinds[0], kinds[500], kinds[501]] == [["name"], [], []]
