"""Test balances, reconciliations and management views against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.operators import management, portfolio
from ledgerloom.operators.postings import Accrual, derive_accruals, expand_postings
from tests.support import CHART, collect_rows, table


@pytest.fixture(scope="module")
def chart(spark):
    return table(spark, "accounts", CHART)


def create_journal_df(spark, *lines):
    return table(spark, "journal_lines", lines)


def test_custom_accruals_round_half_cents_away_from_zero(spark):
    accruals = [Accrual("levy", Decimal("0.5"), ("rent", "misc"))]
    measures = derive_accruals(
        table(spark, "monthly_measures", [dict(rent="-0.05")]), accruals
    )
    rules = [dict(measure_name=name, day_offset=-1) for name in ("levy", "tax")]
    lines = expand_postings(measures, table(spark, "posting_rules", rules), accruals)
    assert collect_rows(lines, "line_no", "txn_date", "debit") == [
        (1, date(2022, 12, 31), -0.03)
    ]


def test_ageing_applies_settlements_in_fifo_order(spark):
    as_of_date = date(2024, 12, 31)
    items = [(91, 10), (90, 20), (31, 40), (30, 80), (200, -15), (-1, -500)]
    receivables = [
        dict(account_code="1002", txn_date=as_of_date - timedelta(age), debit=amount)
        for age, amount in items
    ]
    lines = create_journal_df(
        spark, *receivables, dict(account_code="2001", credit=2, debit=5)
    )
    result = management.receivables_payables_ageing(lines, as_of_date)
    assert collect_rows(result, order=["account_code"]) == [
        (1, "1002", 80, 40, 15, 0, 0),
        (1, "2001", 0, 0, 0, 0, 3),
    ]


def test_fiscal_year_start_month_is_configurable(spark, chart):
    lines = create_journal_df(
        spark, dict(month="March", debit=1), dict(month="April", debit=2)
    )
    for start_month, expected in [(4, [(2022, 1), (2023, 2)]), (1, [(2023, 3)])]:
        grand_totals = management.fiscal_year_subtotals(
            lines, chart, start_month
        ).filter("level = 0")
        assert (
            collect_rows(
                grand_totals, "fiscal_year", "total_debit", order=["fiscal_year"]
            )
            == expected
        )


def test_trailing_year_uses_calendar_months_and_latest_summary(spark):
    months = [
        (2023, "January", 1),
        (2023, "January", 8),
        (2023, "May", 2),
        (2024, "January", 9),
    ]
    summary = [
        dict(year=year, month=month, total_credit=credit)
        for year, month, credit in months
    ]
    result = management.trailing_year_growth(table(spark, "monthly_summary", summary))
    assert collect_rows(result.filter("year = 2024")) == [
        (1, 2024, "January", 9, 8, 12.5, 2, 11, 0)
    ]


def test_portfolio_uses_lower_median_and_ranks_ties_equally(spark):
    rows = [
        dict(entity_id=n, net_profit_loss=net) for n, net in enumerate([9, -1, 9, 2], 1)
    ]
    summary = table(spark, "monthly_summary", rows)
    monthly_pnl = portfolio.portfolio_monthly_pnl(summary)
    assert collect_rows(monthly_pnl, "loss_entities", "median_profit") == [(1, 2)]
    ranking = portfolio.peer_ranking(
        summary, table(spark, "entities", [dict(industry="Retail")])
    )
    assert collect_rows(
        ranking, "industry", "overall_rank", "industry_rank", order=["entity_id"]
    ) == [
        ("Retail", 1, 1),
        ("Unknown", 4, 3),
        ("Unknown", 1, 1),
        ("Unknown", 3, 2),
    ]
