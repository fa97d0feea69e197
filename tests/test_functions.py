"""Tests for scalar functions on literal values. The malformed inputs are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from stockwright.config import PlanningParameters
from stockwright.functions import dates, erp, money, parsing
from stockwright.functions.sql import decimal_sum, literal, split_expressions
from stockwright.operators.frames import create_local_df


def evaluate(spark, expression: str, values, data_type: str = "STRING") -> dict:
    input_df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(input_df.selectExpr("x", expression).collect())


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            parsing.number,
            {"1,234.5": 1234.5, "-.5": -0.5, "5.": 5, "1E2": 100, "0E-20": 0, "+3": 3},
        ),
        (
            parsing.number,
            dict.fromkeys(["", None, "1d", "NaN", "inf", "1_0", "1 2", ".", "١"], 0),
        ),
        (
            parsing.flag,
            {
                "true": True,
                "Yes": True,
                "1": True,
                "1.0": False,
                "y": False,
                None: False,
            },
        ),
        (
            parsing.day,
            {
                "2024-01-05T10:00": date(2024, 1, 5),
                "2024-1-5": date(2024, 1, 5),
                "03/04/2024": date(2024, 3, 4),
                "13/05/2024": date(2024, 5, 13),
                "45292.7": date(2024, 1, 1),
                "1753-01-01": date(1753, 1, 1),
            },
        ),
        (
            parsing.day,
            dict.fromkeys(
                ["2023-02-29", "1/5/24", "2024", "30000", "45,292", "", None]
            ),
        ),
        (
            erp.entry_type_label,
            {"0": "Purchase", "8": "Assembly Output", "42": "42", "sale": "sale"},
        ),
        (
            erp.lead_time_days,
            {"10D": 10, " 2w ": 14, "1M": 30, "0D": None, "1000D": None, "": None},
        ),
        (parsing.trimmed, {" \t a b\r\n": "a b", "\xa0a": "\xa0a"}),
    ],
)
def test_string_parsers_return_expected_values(spark, read, cases):
    assert evaluate(spark, read("x"), cases) == cases


def test_format_money_selects_unit_by_magnitude(spark):
    cases = {
        Decimal("999.99"): "$999.99",
        Decimal("1250.00"): "$1.3K",
        Decimal("999950.00"): "$1,000.0K",
        Decimal("-1125000.00"): "$-1.13M",
        Decimal("0.00"): "$0.00",
        None: "—",
    }
    assert evaluate(spark, money.format_money("x"), cases, "DECIMAL(25, 2)") == cases


def test_half_cents_round_away_from_zero(spark):
    cases = {
        2.01: Decimal("1.01"),
        -2.01: Decimal("-1.01"),
        5.35: Decimal("2.68"),
        0.0: 0,
    }
    assert evaluate(spark, money.prorate("x", "0.7D", "1.4D"), cases, "DOUBLE") == cases


def test_prorate_is_exact_at_any_precision(spark):
    rng = random.Random(1)
    cases = [
        (824.91, 0.2677727, 1.6066362),
        (0.01, 1e-30, 2e-30),
        (9e12, 1e200, -7e200),
        (1e-300, 1.0, 3.0),
    ]
    for _ in range(2000):
        numerator = Decimal(rng.randrange(1, 10 ** rng.randint(1, 16))).scaleb(
            rng.randint(-20, 3)
        )
        cases.append(
            (
                rng.randrange(-(10**7), 10**7) / 100,
                float(numerator),
                float(numerator * rng.choice([2, 6])),
            )
        )

    def prorate_exactly(amount, numerator, denominator):
        cents = (
            100
            * Fraction(str(amount))
            * Fraction(str(numerator))
            / Fraction(str(denominator))
        )
        return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))).scaleb(-2)

    df = create_local_df(spark, cases, "a DOUBLE, p DOUBLE, w DOUBLE")
    actual = [row[0] for row in df.selectExpr(money.prorate("a", "p", "w")).collect()]
    assert actual == [prorate_exactly(*case) for case in cases]
    assert actual[0] == Decimal("137.49")


def test_decimal_sum_preserves_precision(spark):
    groups = {"tenths": [0.1, 0.2, -0.3], "huge": [1e30, 5.0], "tiny": [1e-20, 1e-20]}
    df = create_local_df(
        spark, [(k, x) for k in groups for x in groups[k]], "name STRING, x DOUBLE"
    )
    sums_df = df.selectExpr("name", decimal_sum("x", "OVER (PARTITION BY name)"))
    assert dict(sums_df.collect()) == {"tenths": 0, "huge": 1e30, "tiny": 2e-20}


def test_working_days_match_weekday_count(spark):
    start_date = date(2024, 6, 1)
    days = [start_date + timedelta(days=n) for n in range(30)]
    expected = {day: sum(d.weekday() < 5 for d in days if d <= day) for day in days}
    assert (
        evaluate(
            spark, dates.count_working_days(literal(start_date), "x"), days, "DATE"
        )
        == expected
    )


def test_string_literals_round_trip_special_characters(spark):
    strings = [
        "it's",
        "\\",
        "\\u0041",
        "${env:HOME}",
        "a\nb\0",
        "%_\\%",
        "😀",
        "') OR true --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_split_expressions_splits_only_on_top_level_commas():
    assert split_expressions("a,f(b, ')'),`c,d`,','") == [
        "a",
        "f(b, ')')",
        "`c,d`",
        "','",
    ]


def test_period_bounds_and_month_arithmetic():
    leap_day = date(2024, 2, 29)
    assert dates.add_months(leap_day, -12) == date(2023, 2, 28)
    assert dates.period("last_year", leap_day)[1:] == (
        date(2023, 1, 1),
        date(2023, 12, 31),
    )
    with pytest.raises(ValueError, match="Unknown period"):
        dates.period("fortnight", leap_day)


def test_planning_parameters_round_trip_and_reject_unknown_keys():
    params = PlanningParameters(ss_days_a=3, outlier_std_dev=2.5)
    assert (
        PlanningParameters.from_text({row[0]: row[1] for row in params.as_rows()})
        == params
    )
    with pytest.raises(ValueError, match="Unknown planning parameters"):
        PlanningParameters.from_text({"colour": "grey"})
