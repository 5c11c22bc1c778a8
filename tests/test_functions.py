"""Tests for column expressions. The malformed dates, amounts and JSON are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from cashloom.functions import dates, money, variants
from cashloom.functions.expressions import literal


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each value of the ``text`` column."""

    def assert_cases(expression: str, cases: dict) -> None:
        sql_literals = ", ".join(
            "NULL" if text is None else literal(text) for text in cases
        )
        result_df = spark.sql(
            f"SELECT explode(array({sql_literals})) AS text"
        ).selectExpr("text", expression)
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_read_date_parses_first_ten_characters(check):
    invalid = [
        "31/03/2026",
        "2026-02-30",
        "2026-6-1",
        "2026",
        " 2026-06-01",
        "0000-01-01",
        "",
    ]
    check(
        dates.read_date("text"),
        {
            "2024-02-29": date(2024, 2, 29),
            "2026-06-01T23:59:59-03:00": date(2026, 6, 1),
            "2026-06-01junk": date(2026, 6, 1),
            **dict.fromkeys([*invalid, None]),
        },
    )


def test_parse_amount_rounds_half_away_from_zero(check):
    invalid = [
        "1.250,00",
        "R$ 90",
        "",
        "1e3",
        "+5",
        ".5",
        "5\n",
        "1" * 17,
        "9" * 16 + ".995",
    ]
    check(
        money.parse_amount("text"),
        {
            " 2.675 ": Decimal("2.68"),
            "-2.665": Decimal("-2.67"),
            "0.004" + "9" * 50: Decimal(0),
            "1234567890123456.78": Decimal("1234567890123456.78"),
            **dict.fromkeys(invalid),
        },
    )


def test_variant_amount_parses_numbers_exactly_and_strings_strictly(check):
    check(
        variants.amount("parse_json(text)"),
        {
            "1234567890123456.785": Decimal("1234567890123456.79"),
            "1e7": Decimal(10_000_000),
            '" 7.5 "': Decimal("7.5"),
            **dict.fromkeys(['"1e7"', "1e30", "null", "{}"]),
        },
    )


def test_parse_strict_requires_single_valid_json_document(check):
    invalid = [
        "502 Bad Gateway",
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}}',
        '1,"b":2',
        "{'a':1}",
    ]
    check(
        f"to_json({variants.parse_strict('text')})",
        {
            ' {"a":1,"a":2}\n': '{"a":2}',
            "null": "null",
            **dict.fromkeys([*invalid, "[1,]", "", None]),
        },
    )


def test_parse_lenient_accepts_single_quotes_and_none(check):
    check(
        f"to_json({variants.parse_lenient('text')})",
        {
            "[None, {'a': 'None', 'b': None}]": '[null,{"a":"None","b":null}]',
            """{'a': "d'None", "b": None}""": """{"a":"d'None","b":null}""",
            "[{'a'": None,
        },
    )


def test_month_ranges(check):
    check(
        dates.month_range("DATE '2025-11-30'", "CAST(text AS DATE)"),
        {
            "2026-01-01": [date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1)],
            "2025-10-01": None,
            None: None,
        },
    )


def test_format_compact_amount_selects_unit_before_rounding(check):
    check(
        money.format_compact_amount(f"CAST(text AS {money.TOTAL_TYPE})"),
        {
            "-1234567.00": "-1,23 Mi",
            "1004999.99": "1,00 Mi",
            "999999.00": "1.000,00 Mil",
            "1005.00": "1,01 Mil",
            "999.99": "999,99",
            "0": "0,00",
        },
    )


def test_format_whole_reais_rounds_half_to_even(check):
    check(
        money.format_whole_reais("CAST(text AS DOUBLE)"),
        {"-1234.5": "R$ 1.234", "1235.4999999": "R$ 1.236", "0.5": "R$ 0"},
    )


def test_format_percent(check):
    check(
        money.format_percent("CAST(text AS DOUBLE)", 1, "N/D", plus="+"),
        {"12.25": "+12.2%", "0": "+0.0%", "-1234.56": "-1234.6%", None: "N/D"},
    )


def test_equal_shares_sum_without_rounding_error(spark):
    share_expr = money.equal_share("100.00", "7")
    total_df = spark.range(7000).selectExpr(
        money.shares_to_double(f"sum({share_expr})")
    )
    assert total_df.first()[0] == 100_000


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "d'água \\n '' \""
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
