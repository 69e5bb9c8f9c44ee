"""Test cell parsers and money arithmetic against hand-calculated values. The malformed cells are synthetic."""

import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tierbook.functions import cells, money, periods, text


def evaluate(spark, expression, values):
    df = make_df(spark, "cell string", [(value,) for value in values])
    return dict(df.select("cell", expression.cast("string")).collect())


PARSER_CASES = {
    "money": (
        cells.parse_money,
        {
            "$1,234.5": "1234.50",
            "-3": "-3.00",
            "-$0.005": "-0.01",
            "+2.344": "2.34",
            "-0.001": "0.00",
        }
        | dict.fromkeys(
            [
                "(12.00)",
                "n/a",
                "nan",
                "1e3",
                ".5",
                "5.",
                "$ 5",
                "٣",
                "5\n",
                "10000000000000",
                None,
            ]
        ),
    ),
    "money or zero": (
        cells.money_or_zero,
        {"7": "7.00", "#REF!": "0.00", None: "0.00"},
    ),
    "integer": (cells.parse_integer, {"-2.5": "-3", "9.0": "9", "2147483648": None}),
    "rate as written": (
        lambda cell: cells.parse_rate(cell, percent=False, decimal_comma=True),
        {"7,0%": "7.000000", "0.07": "0.070000", "1000": None, "%": None},
    ),
    "percentage": (
        lambda cell: cells.parse_rate(cell, percent=True),
        {
            "7.5%": "0.075000",
            "0.07": "0.000700",
            "0.00005": "0.000001",
            "7,5%": None,
            "1000": "10.000000",
        },
    ),
    "mixed rate": (
        cells.infer_rate,
        dict.fromkeys(["5%", "5", "0.05", "5,0%"], "0.050000")
        | {
            "1": "0.010000",
            "0.99995": "1.000000",
            "12.345": "0.123500",
            "12.345%": "0.123450",
        }
        | dict.fromkeys(["abc", "-5", "5,0", None], "0.000000"),
    ),
    "date": (
        cells.parse_date,
        dict.fromkeys(
            ["2025-01-05", "2025-01-05 23:59:59", "1/5/2025", "01-05-2025"],
            "2025-01-05",
        )
        | dict.fromkeys(
            [
                "2/30/2026",
                "2025-1-5",
                "2025",
                "1/5-2025",
                "1/5/25",
                "2025-01-05 24:00:00",
                "2/29/1500",
            ]
        ),
    ),
    "id": (
        cells.clean_id,
        {
            "1234.0": "1234",
            "0042.00": "0042",
            "12.50": "12.50",
            "A1.0": "A1.0",
            "12E5": "12E5",
        },
    ),
    "zero": (
        cells.is_zero,
        {"0": "true", "-00.0": "true", "0.001": "false", "$0": "false", None: "false"},
    ),
    "name": (
        text.name_key,
        {"\tDÉCOR\N{NO-BREAK SPACE} Inc\n": "décor inc", " ": None},
    ),
    "month": (
        periods.month_number,
        {"March": "3", "December": "12", "march": None, None: None},
    ),
}


@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_return_expected_values(spark, kind):
    parse, expected = PARSER_CASES[kind]
    assert evaluate(spark, parse("cell"), expected) == expected


def test_trim_and_collapse_use_same_whitespace_characters(spark):
    candidates = [
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    ] + ["\N{ZERO WIDTH SPACE}"]
    expected = {f"{char}x{char}": char in text.WHITESPACE for char in candidates}
    for clean in (text.trimmed, text.clean_text, text.collapsed):
        assert {
            cell: value == "x"
            for cell, value in evaluate(spark, clean("cell"), expected).items()
        } == expected


def test_attainment_is_rounded_once(spark):
    cases = {
        ("50", "200"): "25.00",
        ("50", "0"): "0.00",
        ("50", "-1"): "0.00",
        ("-0.01", "200"): "-0.01",
        ("1000000000.00", "20000000000000.01"): "0.00",
    }
    df = make_df(
        spark,
        "sales decimal(25,2), goal decimal(25,2)",
        [tuple(map(Decimal, case)) for case in cases],
    )
    assert [
        str(row[0]) for row in df.select(money.attainment("sales", "goal")).collect()
    ] == list(cases.values())


def test_formats_money_and_percentages(spark):
    amount = F.col("cell").cast(money.TOTAL_TYPE)
    money_cases = {
        "1234.5": "$1,234.50",
        "-1234.5": "$-1,234.50",
        "-0.001": "$0.00",
        None: None,
    }
    percent_cases = {"1234.5": "1234.50%", "-3": "-3.00%", "0": "0.00%"}
    assert evaluate(spark, money.format_money(amount), money_cases) == money_cases
    assert evaluate(spark, money.format_percent(amount), percent_cases) == percent_cases


def test_month_index_increments_across_year_boundary(spark):
    next_periods = {"2024-11": "2024-12", "2024-12": "2025-01"}
    assert (
        evaluate(
            spark,
            periods.month_index_to_period(periods.period_to_month_index("cell") + 1),
            next_periods,
        )
        == next_periods
    )
