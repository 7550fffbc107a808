"""Edge-case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fleetgauge.functions import agent, numbers, resources, statements, text, times


def check(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as the input values followed by the expected result."""
    rows = (
        spark.createDataFrame([case[:-1] for case in cases], schema)
        .coalesce(1)
        .select("*", expression)
        .collect()
    )
    assert [tuple(row) for row in rows] == cases


def test_extracts_statement_by_offsets(spark):
    cases = [
        ("abcdef", 0, -1, "abcdef"),
        ("abcdef", 4, 0, "cdef"),
        ("abcdef", 2, 6, "bcd"),
        ("abcdef", 3, 7, "bcd"),
        ("abcdef", 8, 400, "ef"),
        ("abcdef", 400, -1, ""),
        ("abcdef", 8, 2, ""),
        ("abcdef", -4, 2, "ab"),
        ("abcdef", 0, -6, ""),
        ("äö😀ß", 2, 4, "ö😀"),
        ("abcdef", None, 4, None),
        ("abcdef", 0, None, None),
        (None, 0, -1, None),
    ]
    check(
        spark,
        "batch_text string, start_offset int, end_offset int",
        statements.statement(),
        cases,
    )


def test_extracts_statement_or_falls_back_to_batch(spark):
    # The control characters are intentional.
    cases = [
        (" go; stop ", 10, 16, ("statement", "stop")),
        (" go; stop ", 10, None, ("statement", "stop ")),
        (" go; stop ", 12, 16, ("mid_word", " go; stop ")),
        (" go; stop ", 10, 20, ("stale", " go; stop ")),
        (" go; stop\t ", None, 4, ("whole", "go; stop\t")),
        ("go", 1, -1, ("statement", "go")),
        ("éa", 2, -1, ("statement", "a")),
        ("", 0, -1, ("stale", "")),
        ("a\x00b\x01\x0b\x1f\r\n", 0, 0, ("whole", "ab???\r\n")),
    ]
    expression = F.struct(
        statements.text_class(), statements.extract_statement_or_batch()
    )
    check(
        spark, "batch_text string, start_offset int, end_offset int", expression, cases
    )


def test_page_type(spark):
    pages_by_type = {
        "PFS": [0, 1, 8088, 16176],
        "GAM": [2, 511232],
        "SGAM": [3, 511233],
        "DCM": [6, 511238],
        "BCM": [7, 1022471],
        "*": [4, 8089, 511234],
        None: [None],
    }
    cases = [
        (page, page_type)
        for page_type, pages in pages_by_type.items()
        for page in pages
    ]
    check(spark, "page bigint", resources.page_type("page"), cases)


def test_extracts_item_id_from_resource(spark):
    cases = [
        ("keylock dbid=5 mode=X", 5),
        ("keylock mode=X dbid=-5", -5),
        ("keylock xdbid=5", None),
        ("dbid=5", None),
        ("keylock dbid= 5", None),
        ("keylock dbid=5x", None),
        ("keylock dbid=5\n", None),
        ("keylock dbid=1.0", None),
        ("keylock dbid=99999999999999999999", None),
        (None, None),
    ]
    check(spark, "resource string", resources.item_id("resource", "dbid"), cases)


def test_safe_divide_rounds_half_away_from_zero(spark):
    cases = [
        (1005, 1000, Decimal("1.01")),
        (-1005, 1000, Decimal("-1.01")),
        (1004999999, 10**9, Decimal("1.00")),
        (1, 0, None),
        (2**62, 1, None),
    ]
    check(
        spark,
        "a bigint, b bigint",
        numbers.safe_divide("a", "b", "decimal(8,2)"),
        cases,
    )


def test_time_differences(spark):
    cases = [
        (datetime(2024, 1, 1, 10, 0, 59), datetime(2024, 1, 1, 10, 1, 1), (1, 2_000)),
        (datetime(2024, 1, 1, 10, 1, 1), datetime(2024, 1, 1, 10, 0, 59), (-1, -2_000)),
        (
            datetime(2024, 1, 1, 10, 0, 0, 900),
            datetime(2024, 1, 1, 10, 0, 0, 2_100),
            (0, 1),
        ),
        (datetime(1899, 12, 31, 23, 59, 59, 500_000), datetime(1900, 1, 1), (1, 500)),
        # This hour is a DST gap in the session time zone, which must not affect the result.
        (datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 2, 30), (31, 1_860_000)),
    ]
    expression = F.struct(
        times.count_time_boundaries("a", "b", times.MINUTE),
        times.milliseconds_between("a", "b"),
    )
    check(spark, "a timestamp_ntz, b timestamp_ntz", expression, cases)


def test_format_duration(spark):
    cases = [
        (-5, "00 00:00:00.000"),
        (90_061_007, "01 01:01:01.007"),
        (8_640_000_000, "100 00:00:00.000"),
        (None, None),
    ]
    check(
        spark,
        "ms bigint",
        times.format_duration("ms", times.count_day_digits("ms")),
        cases,
    )


def test_extracts_job_and_step_ids_from_program_name(spark):
    program = (
        "SQLAgent - TSQL JobStep (Job 0x00112233445566778899aabbccddeeff : Step 12)"
    )
    expected_ids = ("33221100-5544-7766-8899-AABBCCDDEEFF", 12)
    null_ids = (None, None)
    cases = [
        (program, expected_ids),
        (f"{program}  ", expected_ids),
        (program[:40], null_ids),
        (f" {program}", null_ids),
        (None, null_ids),
    ]
    check(
        spark,
        "name string",
        F.struct(agent.extract_job_id("name"), agent.extract_step_id("name")),
        cases,
    )


def test_like_pattern_treats_backslash_as_literal(spark):
    cases = [
        ("CORP\\Ann  ", True),
        ("corp\\an", False),
        ("corpann", False),
        ("corp\\a\nnie", True),
        (None, None),
    ]
    check(spark, "name string", text.matches_like_pattern("name", "corp\\A_n% "), cases)


def test_splits_path_into_folder_and_file_name(spark):
    cases = [
        ("C:\\a\\b.ss", ("C:\\a\\", "b.ss")),
        ("b.ss", ("", "b.ss")),
        ("C:\\a\\", ("C:\\a\\", "")),
    ]
    check(
        spark,
        "path string",
        F.struct(text.folder_of("path"), text.extract_file_name("path")),
        cases,
    )
