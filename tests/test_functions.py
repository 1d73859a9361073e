"""Test money arithmetic and text parsing against exact Python reference values."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    ONE_CENT,
    multiple_of_mean,
    percent,
    total,
    sum_money,
)
from ledgerloom.functions.periods import (
    month_number,
    period_index,
    quarter_name,
    year_and_month,
)
from ledgerloom.operators.cleaning import clean_amounts, standardize_fields
from tests.support import collect_rows, table

MAX_CENTS = 10**18 - 1
cents_strategy = st.integers(-MAX_CENTS, MAX_CENTS) | st.integers(-2000, 2000)


def calculate_exact_percent(numerator, denominator, places):
    if (
        denominator == 0
        or abs(numerator) * 10 ** (places + 3) >= abs(denominator) * 9 * 10**18
    ):
        return None
    scaled = Fraction(100 * 10**places * numerator, denominator)
    return Decimal(
        int(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
    ).scaleb(-places)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(cents_strategy, cents_strategy), min_size=50, max_size=100))
@example(
    [(123449999, 10**9), (1, 20000), (-1, 20000), (1, -2000), (5, 0), (MAX_CENTS, 1)]
)
@example([(12345 * 10**12 - 1, 10**17), (12345 * 10**12, 10**17)])
def test_percent_rounds_once_half_away_from_zero(spark, pairs):
    amounts = [
        dict(debit=numerator * ONE_CENT, credit=denominator * ONE_CENT)
        for numerator, denominator in pairs
    ]
    result = table(spark, "journal_lines", amounts).select(
        percent("debit", "credit"), percent("debit", "credit", places=1)
    )
    assert result.collect() == [
        (calculate_exact_percent(*pair, 2), calculate_exact_percent(*pair, 1))
        for pair in pairs
    ]


def test_total_and_sum_money_preserve_precision_and_differ_only_on_nulls(spark):
    lines = table(
        spark,
        "journal_lines",
        [
            dict(debit="9999999999999999.98", credit=None),
            dict(debit="0.01", credit=None),
        ],
    )
    result = lines.agg(total("debit"), total("credit"), sum_money("credit"))
    assert result.first() == (Decimal("9999999999999999.99"), 0, None)
    assert {dtype for _, dtype in result.dtypes} == {"decimal(18,2)"}


def test_multiple_of_mean_truncates_instead_of_rounding(spark):
    cases = [(7, 2), (8, 3), (0, 0)]
    thresholds = [
        multiple_of_mean(1.5, F.lit(value_sum), F.lit(count))
        for value_sum, count in cases
    ]
    assert spark.range(1).select(*thresholds).first() == (5, 4, None)


def test_period_functions_require_exact_month_names(spark):
    months = table(
        spark, "journal_lines", [dict(month=m) for m in ["March", "December", "MAY"]]
    )
    result = months.select(
        month_number(), quarter_name(), *year_and_month(period_index() + 1)
    )
    assert result.collect() == [
        (3, "Q1", 2023, "April"),
        (12, "Q4", 2024, "January"),
        (None,) * 4,
    ]


def test_clean_amounts_zeroes_and_flags_invalid_values(spark):
    # Synthetic malformed amounts.
    invalid = [
        "abc",
        "1,000",
        "$5",
        "(5)",
        "NaN",
        "inf",
        "1e30",
        "1_0",
        "٣",
        "1d",
        ".",
        "1 0",
        "1e",
    ]
    invalid += ["9999999999999999.995", "1e99999999999", "\x001"]
    valid = {
        None: 0,
        "": 0,
        "\u3000": 0,
        " -1.5 ": -1.5,
        "1e3": 1000,
        "12.345": 12.35,
        "+.5": 0.5,
    }
    valid |= {
        "-0.005": -0.01,
        "\xa07.\n": 7,
        "0e50": 0,
        "1e-99999999999": 0,
        "5E-3": 0.01,
    }
    feed = table(
        spark, "journal_feed", [dict(debit=text) for text in [*invalid, *valid]]
    )
    assert collect_rows(clean_amounts(feed, ["debit"]), "debit", "debit_lost") == [
        *[(0, True)] * len(invalid),
        *[(value, False) for value in valid.values()],
    ]


def test_parses_currency_strings(spark):
    valid = {
        "$1,234.50": 1234.5,
        "($ 1,234.50)": -1234.5,
        "-$ 3": -3,
        "123450e-2": 1234.5,
    }
    valid |= {"(1e-2)": -0.01, "1\u202f000": 1000, " ": None, None: None}
    invalid = ["$", "()", "(-5)", "(+5)", "-(5)", "((5))", "n/a", "1e30", "1.2.3"]
    feed = table(
        spark, "journal_feed", [dict(debit=text) for text in [*valid, *invalid]]
    )
    assert collect_rows(
        standardize_fields(feed, amounts=["debit"]), "debit", "unreadable"
    ) == [
        *[(value, "") for value in valid.values()],
        *[(None, "debit")] * len(invalid),
    ]


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid = ["2024-09-08", "08/09/2024", "8-Sep-2024", "08-sEP-2024", "\t20240908 "]
    invalid = [
        "2025-02-29",
        "2024-9-8",
        "8/9/2024",
        "8-Sept-2024",
        "8-Mrz-2024",
        "00000101",
    ]
    feed = table(
        spark, "journal_feed", [dict(txn_date=text) for text in valid + invalid]
    )
    assert collect_rows(
        standardize_fields(feed, dates=["txn_date"]), "txn_date", "unreadable"
    ) == [
        *[(date(2024, 9, 8), "")] * len(valid),
        *[(None, "txn_date")] * len(invalid),
    ]


def test_unparseable_fields_are_listed_in_order(spark):
    feed = table(
        spark,
        "journal_feed",
        [dict(txn_date="soon", year="FY25", debit="", credit="?")],
    )
    result = standardize_fields(feed, ["txn_date"], ["year"], ["debit", "credit"])
    assert result.first().unreadable == "txn_date,year,credit"
