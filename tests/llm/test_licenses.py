import random
import re

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.license_templates import DISCRIMINATIVE_WORDS, TEMPLATES
from fleetgauge.llm.licenses import compute_required_bands, scan_licenses
from tests.llm.corpora import by_id, make_documents_df, generate_prose

WORD_PATTERN = r"[^\W_]+(?:(?<=[0-9])\.[1-9][0-9]*)?"


def normal(text):
    return f" {' '.join(re.findall(WORD_PATTERN, text.lower()))} "


def test_notices_match_substring_search(spark, corpus):
    templates = [
        (name, normal(template))
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    texts = {doc_id: normal(text) for doc_id, text in corpus.texts.items()}
    expected = {
        key: ",".join(
            sorted({name for name, template in templates if template in text})
        )
        for key, text in texts.items()
    }
    assert by_id(queries.license_scan(spark, corpus.folder), "licenses") == expected
    assert len(set(expected.values())) > 4


def test_each_template_matches_only_its_own_license_at_every_offset(spark):
    templates = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    cases = [
        (*template, before, after)
        for template in templates
        for before in range(9)
        for after in (0, 1, 2, 3, 20)
    ]
    texts = [
        f"{generate_prose(i, before)}\n{text.upper()} {generate_prose(-i, after)}"
        for i, (_, text, before, after) in enumerate(cases)
    ]
    notices = by_id(scan_licenses(make_documents_df(spark, texts)), "notices")
    for i, (name, _, before, _) in enumerate(cases):
        assert [
            (notice.license, notice.containment, notice.first_word)
            for notice in notices[i]
        ] == [(name, 1, before)]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_containment_is_exact_at_or_above_threshold(spark, rows_per_band):
    rng = random.Random(5)
    template = normal(generate_prose(7, 102)).split()
    variants = []
    for _ in range(200):
        edit_positions = rng.sample(range(102), rng.randint(4, 9))
        variants.append(
            ["x" if i in edit_positions else word for i, word in enumerate(template)]
        )
    variants.append(template[:82])
    documents_df = make_documents_df(
        spark,
        [
            f"{generate_prose(100 + i, i)} {' '.join(words)}"
            for i, words in enumerate(variants)
        ],
    )
    result_df = scan_licenses(
        documents_df, {"own": [" ".join(template)]}, rows_per_band=rows_per_band
    )
    scores = [
        sum(words[i : i + 3] == template[i : i + 3] for i in range(100)) / 100
        for words in variants
    ]
    assert by_id(result_df, "notices.containment") == {
        i: [score] * (score >= 0.8) for i, score in enumerate(scores)
    }


def test_widely_separated_shingles_do_not_match(spark):
    text = f"under the MIT {generate_prose(1, 100)} the MIT License"
    assert by_id(scan_licenses(make_documents_df(spark, [text])), "notices") == {0: []}


def test_band_count_is_minimal_for_target_recall():
    num_bands = compute_required_bands(
        1, containment=0.8, rows_per_band=1, recall=0.999
    )
    assert (7 / 8) ** num_bands <= 0.001 < (7 / 8) ** (num_bands - 1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_documents_df(spark, []), {"short": ["MIT License"]})


def test_distinguishes_license_versions_and_ignores_incidental_mentions(spark):
    gnu_notice = "You can redistribute it under the terms of the GNU {}General Public License as published by the Free "
    gnu_notice += (
        "Software Foundation; either version {}, or (at your option) any later version."
    )
    cases = {
        gnu_notice.format("Lesser ", "2.1 of the License"): ["LGPL-2.1"],
        gnu_notice.format("Library ", "2 of the License"): ["LGPL-2.0"],
        gnu_notice.format("", "1"): ["GPL-1.0"],
        gnu_notice.format("", "4"): [],
        "Mozilla Public License Version 2.0. 1. Definitions. A Secondary License is either the GNU General Public "
        "License, Version 2.0, the GNU Lesser General Public License, Version 2.1, or the GNU Affero General Public "
        "License, Version 3.0.": ["MPL-2.0"],
        "under the GNU General Public License, version 2, not the GNU Affero General Public License, version 3": [
            "GPL-2.0"
        ],
        "Photos CC BY-SA 3.0, text CC BY-NC-ND 4.0": [
            "CC-BY-SA-3.0",
            "CC-BY-NC-ND-4.0",
        ],
        "Copy this under the terms of the GNU Free Documentation License, Version 1.3": [
            "GFDL-1.3"
        ],
        "Distributed under the Artistic License 2.0": ["Artistic-2.0"],
        "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
    }
    assert by_id(
        scan_licenses(make_documents_df(spark, cases)), "notices.license"
    ) == dict(enumerate(cases.values()))


def reference_containment(template, text):
    def extract_shingles(content):
        words = normal(content).split()
        return list(zip(words, words[1:], words[2:]))

    template_shingles = extract_shingles(template)
    text_shingles = extract_shingles(text)
    required = {
        shingle
        for shingle in template_shingles
        if re.search("[0-9]", "".join(shingle))
        or set(shingle) & set(DISCRIMINATIVE_WORDS)
    }
    windows = [
        set(text_shingles[i : i + int(len(template_shingles) / 0.8)])
        for i in range(len(text_shingles))
    ]
    return max(
        (
            len(window & set(template_shingles)) / len(set(template_shingles))
            for window in windows
            if required <= window
        ),
        default=0,
    )


def test_edited_notices_match_sliding_window_containment(spark):
    rng, texts = random.Random(3), []
    templates = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    for i, (_, template) in enumerate(
        entry for entry in templates for _ in range(len(entry[1]) // 50 + 1)
    ):
        # Synthetic test data: the notice with one word inserted, replaced or deleted.
        words = template.split()
        position = rng.randrange(len(template.split()))
        words[position : position + rng.randrange(2)] = rng.choice([["x"], ["x"], []])
        texts.append(
            f"{generate_prose(i, i % 40)} {' '.join(words)} {generate_prose(-i, 5)}"
        )
    max_scores = [
        max(reference_containment(template, text) for _, template in templates)
        for text in texts
    ]
    actual = by_id(
        scan_licenses(make_documents_df(spark, texts)), "notices.containment"
    )
    assert [max(actual[i], default=0) for i in range(len(texts))] == [
        score * (score >= 0.8) for score in max_scores
    ]
    assert sum(0.8 <= score < 1 for score in max_scores) > 15


def test_reports_both_licenses_on_tie(spark):
    templates = {
        "one": [f"{generate_prose(1, 20)} left"],
        "other": [f"{generate_prose(1, 20)} right"],
    }
    result_df = scan_licenses(
        make_documents_df(
            spark, [generate_prose(1, 20), f"{generate_prose(1, 20)} right"]
        ),
        templates,
    )
    assert by_id(result_df, "notices.license") == {0: ["one", "other"], 1: ["other"]}
