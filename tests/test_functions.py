"""Tests for cell parsers, CSV splitting and column helper functions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions import cells, clock, csv_text, ratios
from starloom.functions.names import normalize_name
from starloom.operators.columns import literal_table
from starloom.sources.bodies import records, with_header
from tests import brute_force
from tests.made_up import EDGE_CASE_VALUES
from tests.support import assert_same_rows, collect_rows

REFERENCE_PARSERS = {
    cells.present: brute_force.present,
    cells.number: brute_force.number,
    cells.whole_number: brute_force.whole_number,
    cells.integer: brute_force.integer,
    cells.date: brute_force.day,
    cells.time: brute_force.time,
    cells.code: brute_force.code,
}
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def text_batches(tokens: list[str], max_tokens: int) -> st.SearchStrategy:
    """Return a strategy that generates strings in batches, since each example runs a Spark job."""
    texts = st.lists(st.sampled_from(tokens), max_size=max_tokens).map("".join)
    return st.lists(texts, min_size=150, max_size=150)


def assert_parsers_match_reference(spark, texts):
    df = literal_table(spark, zip(texts), "`odd.name` string")
    parsed_df = df.select(
        "*",
        *(parser("odd.name").alias(parser.__name__) for parser in REFERENCE_PARSERS),
    )
    assert_same_rows(
        parsed_df,
        [
            (text, *(parser(text) for parser in REFERENCE_PARSERS.values()))
            for text in texts
        ],
    )


def assert_csv_split_matches_reference(spark, bodies):
    files_df = with_header(
        literal_table(spark, enumerate(bodies), "file_id int, body string")
    )
    files_df = files_df.withColumn("records", csv_text.record_count("body"))
    expected = []
    for file_id, body in enumerate(bodies):
        header, *lines = brute_force.parse_csv_lines(body) or [[]]
        numbered_records = list(enumerate(lines, start=1)) or [(None, None)]
        expected += [
            (file_id, header, len(lines), *record) for record in numbered_records
        ]
    assert_same_rows(records(files_df, keep_empty_files=True), expected)


def test_parsers_match_reference_on_edge_cases(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        " 2024-01-01 00:00:00.123456\n",
        "2024-01-01 00:00:00.1234567",
    ]
    timestamps += [
        "2024-01-01 00:00:60",
        "2024-1-1",
        "0001-01-01",
        "9999-12-31",
        "2024-01-01 00:00",
    ]
    numbers = [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1\x0b",
        "4.9",
    ]
    assert_parsers_match_reference(
        spark,
        [*EDGE_CASE_VALUES, *cells.MISSING_TOKENS, *timestamps, *numbers, "9" * 400],
    )


@few_examples
@given(texts=text_batches(list("0019.eE+- \tdx"), 6))
def test_parsers_match_reference_on_random_input(spark, texts):
    assert_parsers_match_reference(spark, texts)


def test_csv_split_matches_reference_on_edge_cases(spark):
    long_cell = '"' + 'a""\n,' * 50_000 + '"'
    bodies = [
        None,
        "",
        "\ufeff",
        "\ufeff\n\na,b\r\n\r\n1,2\r\n",
        'a\n5" nail,"x"y,""\n \n""',
    ]
    assert_csv_split_matches_reference(
        spark, [*bodies, 'a,b\n1,"never\nclosed,2\n', f"a,b\n{long_cell},1\n"]
    )


@few_examples
@given(
    bodies=text_batches(
        ["a", "é", ",", ",", '"', '"', "\n", "\r\n", "\r", " ", "\\"], 20
    )
)
def test_csv_split_matches_reference_on_random_input(spark, bodies):
    assert_csv_split_matches_reference(spark, bodies)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 3, 30, 0, 1)
    df = literal_table(spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz")
    result_df = df.select(
        clock.elapsed_micros("start", "end"),
        clock.truncate_to_hour("start"),
        clock.period_start("start", "week"),
        clock.is_weekend("start"),
    )
    assert collect_rows(result_df) == [
        (3_600_000_001, datetime(2024, 3, 10, 2), date(2024, 3, 4), True)
    ]


@pytest.mark.parametrize(
    ("amount", "divisor", "expected"),
    [
        (10.0, 30.0, (20.0, 20.0, 1 / 3, 100 / 3)),
        (10.0, 0.0, (float("inf"), None, 10.0, None)),
        (0.0, 0.0, (None, None, 0.0, None)),
        (10.0, None, (None, None, 10.0, None)),
        (10.0, -1.0, (-600.0, -600.0, 10.0, None)),
    ],
)
def test_ratios_handle_zero_null_and_negative_divisors(
    spark, amount, divisor, expected
):
    result_df = literal_table(spark, [(amount, divisor)], "a double, b double").select(
        ratios.per_hour("a", "b"),
        ratios.per_hour("a", "b", infinite=False),
        ratios.per_unit("a", "b"),
        ratios.percentage("a", "b"),
    )
    assert_same_rows(result_df, [expected])


def test_normalize_name_ignores_case_whitespace_and_unicode_form(spark):
    names = ["New Åland", " NEW \t A\u030aLAND\n", "New Aland", None]
    normalized_df = literal_table(spark, zip(names), "name string").select(
        normalize_name("name")
    )
    assert collect_rows(normalized_df) == [
        ("new åland",),
        ("new åland",),
        ("new aland",),
        (None,),
    ]
