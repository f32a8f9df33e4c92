from datetime import date

import pytest
from hypothesis import settings

from cardsieve.functions import numbers, times
from cardsieve.functions.json_text import is_json
from cardsieve.functions.sql_text import quoted, text_literal
from tests.builders import columns


def assert_expression_results(spark, expression, expected):
    """Assert that the SQL expression over column ``x`` maps each key of ``expected`` to its value."""
    assert (
        dict(columns(spark, x=list(expected)).selectExpr("x", expression).collect())
        == expected
    )


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's a \\ `name`\n"
    assert spark.sql(
        f"SELECT {text_literal(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}


def test_integers_must_be_in_integer_notation_within_64_bits(spark):
    valid = {"-7": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys([str(2**63), "5.0", "1e3", "five", ""])
    assert_expression_results(
        spark, numbers.parse_or_null("x", "bigint"), valid | invalid
    )


def test_doubles_must_be_finite_decimal_numbers(spark):
    valid = {"-1.5": -1.5, ".5": 0.5, "3.": 3.0, "1E3": 1000.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "inf", "1e999", "1.5d", "0x1p3", "1,5", ""]
    )
    assert_expression_results(
        spark, numbers.parse_or_null("x", "double"), valid | invalid
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        numbers.rounded_ratio("x", "1000", 2),
        {125: 0.12, 135: 0.14, 2675: 2.68, 126: 0.13},
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    assert_expression_results(
        spark,
        numbers.floor_div("x", 1000),
        {x: x // 1000 for x in (-1001, -1000, -1, 0, 999, 2**63 - 1)},
    )


def test_epoch_conversion_uses_utc_even_in_session_timezone_dst_gap(spark):
    expected = {
        1710037800: "2024-03-10 02:30:00",
        -1: "1969-12-31 23:59:59",
        2**62: None,
    }
    assert_expression_results(spark, times.format_utc("x"), expected)
    assert_expression_results(
        spark,
        times.utc_date("x"),
        {x: text and date.fromisoformat(text[:10]) for x, text in expected.items()},
    )


def test_parse_timestamp_date_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "0000-00-00 00:00:00",
        "2024-1-5 10:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:00\n",
    ]
    assert_expression_results(
        spark,
        times.parse_timestamp_date("x"),
        {"2024-02-29 23:59:59": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_is_json_requires_exactly_one_standard_json_value(spark):
    valid = ["null", " 1 ", '"text"', "[]", '{"a": 1, "a": 2}']
    invalid = ["", "1, 2", '{"a": 1} x', '{"a": 1}]', "{'a': 1}", "NaN", '{"a":']
    assert_expression_results(
        spark, is_json("x"), dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )
