"""Standard report tests: manually calculated cases, report options and sort order."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import anomalies, ledger_reports, summary_reports
from ledgerloom.plans.report_pack import full_reports
from ledgerloom.plans.running import run_concurrently
from ledgerloom.sources.tables import Books, read_books
from tests.support import CHART, collect_rows, table, collect_values

REPORT_SORT_KEYS = {
    "monthly_pnl": lambda row: row.summary_id,
    "profit_margins": lambda row: row.summary_id,
    "account_type_breakdown": lambda row: (
        row.account_type,
        row.net_amount is None,
        -(row.net_amount or 0),
    ),
    "top_expense_accounts": lambda row: -row.total_expense,
    "revenue_sources": lambda row: -row.total_revenue,
    "cumulative_profit": lambda row: row.summary_id,
    "month_over_month_growth": lambda row: row.summary_id,
    "month_ranking": lambda row: row.profit_rank,
    "voucher_analysis": lambda row: -row.transaction_count,
    "quarterly_performance": lambda row: row.quarter or "",
    "posting_anomalies": lambda row: row.txn_date,
    "balance_sheet": lambda row: row.account_type,
    "health_scorecard": lambda row: 0,
}


def collect_reports(spark, report_builders):
    tasks = [
        lambda build=build: build().collect() for build in report_builders.values()
    ]
    return dict(zip(report_builders, run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def books(spark, sample_data):
    return read_books(spark, f"{sample_data}/sf0.001")


@pytest.fixture(scope="module")
def reports(spark, books):
    return collect_reports(spark, full_reports(books))


@pytest.fixture(scope="module")
def chart(spark):
    return table(spark, "accounts", CHART)


def create_monthly_summary_df(spark, **columns):
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    return table(spark, "monthly_summary", rows)


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_report_rows_are_sorted(reports, name):
    sort_keys = [
        (row.entity_id, row.year, REPORT_SORT_KEYS[name](row)) for row in reports[name]
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", ["expense_pivot", "working_capital", "tax_provision"])
def test_months_are_sorted_by_earliest_transaction_date(books, reports, name):
    dates_by_month = defaultdict(list)
    for line in books.transactions.collect():
        if name != "expense_pivot" or line.txn_type == "Debit":
            dates_by_month[line.entity_id, line.year, line.month].append(line.txn_date)
    sort_keys = [(*row[:2], min(dates_by_month[row[:3]])) for row in reports[name]]
    assert sort_keys == sorted(sort_keys)


def test_grouped_reports_match_ungrouped_reports_on_filtered_input(
    spark, books, reports
):
    scope_filter = (F.col("entity_id") == 1) & (F.col("year") == 2023)
    accounts_df, lines_df, summary_df = books
    filtered_books = Books(
        accounts_df, lines_df.filter(scope_filter), summary_df.filter(scope_filter)
    )
    for name, rows in collect_reports(
        spark, full_reports(filtered_books, by=())
    ).items():
        scoped_rows = [
            row for row in reports[name] if (row.entity_id, row.year) == (1, 2023)
        ]
        assert rows == [
            tuple(row[column] for column in rows[0].asDict()) for row in scoped_rows
        ], name


def test_quarterly_and_cumulative_profit_reconcile_with_annual_profit(reports):
    annual_profit = {row[:2]: row.annual_profit for row in reports["health_scorecard"]}
    cumulative_profit = {
        row[1:3]: row.cumulative_profit for row in reports["cumulative_profit"]
    }
    quarterly_profit_sum = defaultdict(int)
    for row in reports["quarterly_performance"]:
        quarterly_profit_sum[row[:2]] += row.quarterly_profit
    assert annual_profit == cumulative_profit == quarterly_profit_sum


def test_growth_is_relative_to_absolute_previous_value(spark):
    growth_df = summary_reports.month_over_month_growth(
        create_monthly_summary_df(spark, net_profit_loss=[-100, 50, 0, 10])
    )
    assert collect_values(growth_df, "profit_growth_pct") == [None, 150, -100, None]


def test_tied_months_share_rank_but_may_differ_in_tier(spark):
    summary_df = create_monthly_summary_df(spark, net_profit_loss=[5, 1, 9, 5])
    ranking_df = summary_reports.month_ranking(summary_df, labels=["A", "B", "C"])
    assert collect_rows(
        ranking_df, "summary_id", "profit_rank", "performance_label"
    ) == [
        (3, 1, "A"),
        (1, 2, "A"),
        (4, 2, "B"),
        (2, 4, "C"),
    ]


def test_zero_profit_is_labeled_profitable_month_but_loss_year(spark):
    summary_df = create_monthly_summary_df(spark, net_profit_loss=[0])
    assert collect_values(summary_reports.monthly_pnl(summary_df), "month_status") == [
        "Profitable"
    ]
    assert collect_values(
        summary_reports.profit_margins(summary_df), "profit_margin_pct"
    ) == [None]
    assert collect_values(
        summary_reports.annual_results(summary_df), "year_status"
    ) == ["LOSS YEAR"]


def test_invalid_month_has_null_quarter_unless_default_is_given(spark):
    summary_df = create_monthly_summary_df(spark, month=["October", "Month_2"])
    for default_quarter, expected in [
        (None, [(None, 1), ("Q4", 1)]),
        ("Q4", [("Q4", 2)]),
    ]:
        quarterly_df = summary_reports.quarterly_performance(
            summary_df, unknown=default_quarter
        )
        assert collect_rows(quarterly_df, "quarter", "months_included") == expected


def test_scorecard_options_use_last_balance_and_conventional_debt_ratio(spark, chart):
    summary_df = create_monthly_summary_df(spark, closing_balance=[10, 30, 20])
    lines = [dict(account_code="1002", debit=70), dict(account_code="2001", credit=100)]
    inputs = summary_df, table(spark, "journal_lines", lines), chart
    columns = "year_end_balance", "debt_to_asset_ratio"
    assert collect_rows(summary_reports.health_scorecard(*inputs), *columns) == [
        (30, 0.7)
    ]
    conventional_df = summary_reports.health_scorecard(
        *inputs, year_end="last", conventional_ratio=True
    )
    assert collect_rows(conventional_df, *columns) == [(20, 1.43)]


def test_scorecard_returns_one_row_of_null_metrics_for_empty_input(spark, chart):
    empty_inputs = table(spark, "monthly_summary", []), table(
        spark, "journal_lines", []
    )
    scorecard_df = summary_reports.health_scorecard(*empty_inputs, chart, by=())
    assert collect_rows(scorecard_df) == [(*[None] * 11, "LOSS YEAR")]


def test_same_name_accounts_are_merged_unless_grouped_by_category(spark, chart):
    freight_rows = [
        dict(row, debit=3) for row in CHART if row["account_name"] == "Freight"
    ]
    lines_df = table(spark, "journal_lines", freight_rows)
    for with_category, expected in [(True, [50, 50]), (False, [100])]:
        expenses_df = ledger_reports.top_expense_accounts(
            lines_df, chart, with_category=with_category
        )
        assert collect_values(expenses_df, "pct_of_total_expense") == expected


def test_active_period_is_alphabetical_unless_chronological_is_set(spark, chart):
    sales = [
        dict(account_code="4001", credit=1, month=m)
        for m in ("January", "April", "August")
    ]
    lines_df = table(spark, "journal_lines", sales)
    for chronological, expected in [
        (False, "April → January"),
        (True, "January → August"),
    ]:
        sources_df = ledger_reports.revenue_sources(
            lines_df, chart, chronological=chronological
        )
        assert collect_values(sources_df, "active_period") == [expected]


def test_pivot_cell_is_null_only_if_all_lines_are_null_debits_for_that_account(spark):
    lines = [dict(debit=None), dict(account_name="Fines", debit=9, year=2024)]
    pivot_df = ledger_reports.expense_pivot(table(spark, "journal_lines", lines))
    assert collect_rows(pivot_df, "year", "cogs", "rent") == [
        (2023, None, 0),
        (2024, 0, 0),
    ]


def test_working_capital_ignores_settlements_and_merges_years_without_grouping_keys(
    spark,
):
    postings = [
        dict(debit=10),
        dict(credit=4),
        dict(debit=1, year=2024, txn_date=date(2024, 1, 1)),
    ]
    receivables = [
        dict(posting, account_name="Accounts Receivable") for posting in postings
    ]
    lines_df = table(spark, "journal_lines", receivables)
    assert collect_rows(ledger_reports.working_capital(lines_df, by=())) == [
        ("January", 11, 0, 11)
    ]


def test_debit_of_exactly_twice_the_average_is_not_flagged(spark):
    amounts = {1: [1, 1, 4, 0, -3, None], 2: [1, 1, "4.01"]}
    lines = [
        dict(entity_id=key, debit=debit) for key in amounts for debit in amounts[key]
    ]
    anomalies_df = anomalies.posting_anomalies(table(spark, "journal_lines", lines))
    assert collect_rows(
        anomalies_df, "entity_id", "debit", "avg_debit", "avg_credit"
    ) == [(2, 4.01, 2, None)]


def test_high_debits_returns_top_n_and_breaks_ties_by_id(spark):
    lines_df = table(
        spark, "journal_lines", [dict(debit=debit) for debit in [50, 50, 60, *[1] * 9]]
    )
    assert collect_values(anomalies.high_debits(lines_df, limit=2), "txn_id") == [3, 1]
    assert collect_values(
        anomalies.high_debits(lines_df, by=(), limit=2), "txn_id"
    ) == [3, 1]
