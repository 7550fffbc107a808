"""Test single LIKE patterns and pattern-table joins against a reference matcher."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.patterns import compile_pattern
from fleetgauge.operators.pattern_join import candidate_pairs, like_join
from fleetgauge.operators.session_filter import SessionFilter
from fleetgauge.plans import activity
from fleetgauge.sources.telemetry import Telemetry
from tests.rows import at, batch, query_stat, session
from tests.support import assert_rows, to_multiset, executed_plan, spark_settings


def fits(text, pattern):
    """Return whether text matches a LIKE pattern with '!' as the escape. Malformed patterns never match."""
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(fits(text[offset:], pattern[1:]) for offset in range(len(text) + 1))
    token = re.match(r"(?s)\[(\^?+)((?:!.|[^!\]])*)\]|!.|[^!\[]", pattern)
    if not (token and text):
        return False
    if token[2] is None:
        is_match = token[0] == "_" or token[0][-1] == text[0]
    else:
        ranges = re.findall(r"(?s)(!?.)(?:-(!?.))?", token[2])
        is_match = any(
            low[-1] <= text[0] <= (high or low)[-1] for low, high in ranges
        ) != bool(token[1])
    return is_match and fits(text[1:], pattern[token.end() :])


def random_cases(num_patterns, num_texts):
    rng = random.Random(8)
    characters = "aaabbc0-^][%_!\\.\n😀"

    def random_token():
        class_chars = "".join(rng.choices("abc0--^]!😀", k=rng.randrange(4)))
        return rng.choice(
            [
                "%",
                "%",
                "_",
                f"[{class_chars}]",
                f"[^{class_chars}]",
                "ab",
                "abab",
                *rng.choices(characters, k=4),
            ]
        )

    return (
        sorted(
            {
                "".join(random_token() for _ in range(rng.randrange(5)))
                for _ in range(num_patterns)
            }
        ),
        sorted(
            {
                "".join(rng.choices([*characters, "abab"], k=rng.randrange(6)))
                for _ in range(num_texts)
            }
        ),
    )


def test_like_join_matches_brute_force_on_random_patterns(spark):
    patterns, texts = random_cases(3_000, 250)
    texts_df = spark.createDataFrame(
        [(copy, text) for copy in (1, 2) for text in (*texts, None)],
        "copy int, said string",
    )
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in (*patterns, *patterns[:50], None)], "pattern string"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = like_join(texts_df, "said", patterns_df, escape="!")
        assert not re.search("NestedLoop|Cartesian|Python", executed_plan(joined_df))
    expected = [
        (text, pattern) for text in texts for pattern in patterns if fits(text, pattern)
    ]
    assert len(expected) > 10_000
    assert to_multiset(joined_df.collect()) == to_multiset(
        (copy, *pair) for copy in (1, 2) for pair in expected
    )


def test_session_filter_matches_reference_on_random_patterns(spark, landing):
    patterns, logins = random_cases(300, 200)
    filters = {}
    for pattern in filter(None, patterns):
        try:
            filters[pattern] = SessionFilter(
                include=pattern.upper() + " ", include_by="login", escape="!"
            ).condition()
        except ValueError:
            assert not any(fits(login, pattern) for login in logins)
    sessions_df = Telemetry(
        spark,
        landing.land(
            session_samples=[session(1, login_name=login) for login in logins]
        ),
    ).sessions
    actual = dict(
        sessions_df.select("login_name", F.array(*filters.values())).collect()
    )
    assert actual == {
        login: [fits(login, pattern) for pattern in filters] for login in logins
    }


def test_session_filter_supports_character_classes_and_escapes(spark, landing):
    logins = {1: "SVC7_load  ", 2: "svc7xload", 3: "svc_load", 4: "svc0_", 5: "svc12_a"}
    folder = landing.land(
        session_samples=[
            session(session_id, login_name=name, host_name="ab"[session_id == 4])
            for session_id, name in logins.items()
        ]
    )
    session_filter = SessionFilter(
        include="svc[0-9]!_%",
        include_by="login",
        exclude="[^a]",
        exclude_by="host",
        escape="!",
    )
    assert_rows(
        activity.filtered_sessions_with_blockers(spark, folder, session_filter),
        "session_id",
        [1],
    )


@pytest.mark.parametrize(
    ("pattern", "escape"),
    [("svc[0-9", ""), ("50!", "!"), ("[a!]", "!"), ("a", "!!"), ("a", "x")],
)
def test_malformed_filters_are_rejected(pattern, escape):
    with pytest.raises(ValueError):
        SessionFilter(include=pattern, include_by="login", escape=escape)


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    regex = compile_pattern("%a" * 30 + "%b").regex
    assert spark.range(1).select(
        F.repeat(F.lit("a"), 200_000).rlike(regex)
    ).first() == (False,)


def test_candidate_pairs_stay_selective_when_patterns_share_longest_literal(spark):
    names_df = spark.range(3_000).withColumn("name", F.expr("left(md5(string(id)), 6)"))
    texts_df = names_df.selectExpr(
        "id AS text_id",
        "'select top(1) something from [' || name || '] where 1 = 1' AS text",
    )
    patterns_df = names_df.selectExpr(
        "'select top([0-9]) something from %![' || name || '!]%' AS pattern"
    )
    assert candidate_pairs(texts_df, patterns_df, escape="!").count() == 3_000
