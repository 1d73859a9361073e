"""Report pack tests: short report output, and parity of shared-aggregate and standalone reports."""

from datetime import date

import pytest

from ledgerloom.operators import anomalies, ledger_reports
from ledgerloom.operators.windows import MIN_SPLIT_ROWS_SETTING
from ledgerloom.plans.report_pack import full_reports, run_report_pack, short_reports
from ledgerloom.sources.tables import Books, read_books
from tests.awkward_books import generate_edge_case_tables
from tests.support import (
    CHART,
    assert_matches_sql_definition,
    write_table_file,
    collect_rows,
    scans_of,
    table,
)

JAN, APR = "January", "April"
DAY = date(2023, 1, 15)
SUMMARY = [
    dict(
        month=JAN,
        total_debit=60,
        total_credit=200,
        net_profit_loss=140,
        closing_balance=640,
    ),
    dict(
        month=APR,
        total_debit=180,
        total_credit=150,
        net_profit_loss=-30,
        closing_balance=610,
    ),
]
# January journal lines as (account code, debit, credit, voucher type).
POSTINGS = [
    ("4001", 0, 150, "Sales"),
    ("4002", 0, 50, "Sales"),
    ("5001", 10, 0, "Purchase"),
    ("5001", 50, 0, "Purchase"),
    ("5110", 12, 0, "Purchase"),
    ("5410", 8, 0, "Purchase"),
    ("1002", 45, 0, "Journal"),
    ("2001", 0, 24, "Journal"),
    ("2003", 0, 30, "Journal"),
]

# Expected columns and rows per short report, excluding the scope columns (entity 1, year 2023).
EXPECTED_REPORTS = {
    "monthly_pnl": (
        "summary_id month revenue expenses net_profit balance",
        [(1, JAN, 200, 60, 140, 640), (2, APR, 150, 180, -30, 610)],
    ),
    "profit_margins": (
        "summary_id month profit_margin_pct expense_ratio_pct",
        [(1, JAN, 70, 30), (2, APR, -20, 120)],
    ),
    "account_type_breakdown": (
        "account_type category total_debit total_credit net_amount",
        [
            ("Asset", "Trade", 45, 0, -45),
            ("Expense", "Selling", 8, 0, -8),
            ("Expense", "Goods", 72, 0, -72),
            ("Income", "Turnover", 0, 200, 200),
            ("Liability", "Dues", 0, 30, 30),
            ("Liability", "Trade", 0, 24, 24),
        ],
    ),
    "top_expense_accounts": (
        "account_name total_expense pct_of_total",
        [("Cost of Goods Sold", 60, 75), ("Freight", 20, 25)],
    ),
    "revenue_sources": (
        "account_name total_revenue revenue_share_pct",
        [("Sales Revenue", 150, 75), ("Service Revenue", 50, 25)],
    ),
    "cumulative_profit": (
        "summary_id month monthly_net cumulative_profit closing_balance",
        [(1, JAN, 140, 140, 640), (2, APR, -30, 110, 610)],
    ),
    "month_over_month_growth": (
        "summary_id month revenue revenue_mom_pct profit_mom_pct",
        [(1, JAN, 200, None, None), (2, APR, 150, -25, -121.4)],
    ),
    "month_ranking": (
        "summary_id month net_profit profit_rank tier",
        [(1, JAN, 140, 1, "High"), (2, APR, -30, 2, "Average")],
    ),
    "voucher_analysis": (
        "voucher_type txns total_debit total_credit pct_of_txns",
        [
            ("Purchase", 4, 80, 0, 44.44),
            ("Journal", 3, 45, 54, 33.33),
            ("Sales", 2, 0, 200, 22.22),
        ],
    ),
    "quarterly_performance": (
        "quarter revenue expenses profit margin_pct",
        [("Q1", 200, 60, 140, 70), ("Q2", 150, 180, -30, -20)],
    ),
    "expense_pivot": ("month salaries cogs marketing rent", [(JAN, 0, 60, 0, 0)]),
    "working_capital": ("month ar ap net_working_capital", [(JAN, 45, 24, 21)]),
    "high_debits": (
        "txn_id txn_date month account_name debit avg_debit flag",
        [(4, DAY, JAN, "Cost of Goods Sold", 50, 30, "HIGH DEBIT")],
    ),
    "tax_provision": ("month revenue tax effective_tax_rate_pct", [(JAN, 200, 30, 15)]),
    "balance_sheet": (
        "account_type category account_name net_balance",
        [
            ("Asset", "Trade", "Accounts Receivable", 45),
            ("Liability", "Dues", "Tax Payable", -30),
            ("Liability", "Trade", "Accounts Payable", -24),
        ],
    ),
    "health_scorecard": (
        "revenue expenses profit margin_pct yr_end_balance status",
        [(350, 240, 110, 31.43, 640, "PROFITABLE YEAR")],
    ),
}


@pytest.fixture(scope="module")
def short_pack(spark):
    account_names = {
        account["account_code"]: account["account_name"] for account in CHART
    }
    lines = [
        dict(
            account_code=code,
            account_name=account_names[code],
            debit=debit,
            credit=credit,
        )
        | dict(txn_type="Debit" if debit else "Credit", voucher_type=voucher_type)
        for code, debit, credit, voucher_type in POSTINGS
    ]
    tables = (
        table(spark, *pair) for pair in zip(Books._fields, (CHART, lines, SUMMARY))
    )
    return short_reports(Books(*tables))


@pytest.mark.parametrize("number, name", list(enumerate(EXPECTED_REPORTS)))
def test_short_report_matches_expected_output(short_pack, number, name):
    assert list(short_pack)[number] == name
    report_df = (
        short_pack[name]()
        .filter("entity_id = 1 AND year = 2023")
        .drop("entity_id", "year")
    )
    assert (" ".join(report_df.columns), collect_rows(report_df)) == EXPECTED_REPORTS[
        name
    ]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("awkward"))
    for name in ("accounts", "journal_lines", "monthly_summary"):
        write_table_file(root, name, generate_edge_case_tables()[name])
    return root


def test_report_pack_scans_journal_twice_and_matches_sql_definitions(
    spark, awkward, folder
):
    books = read_books(spark, awkward)
    with scans_of(spark, f"{awkward}/journal_lines") as scans:
        manifest_df = run_report_pack(books, folder)
    assert len(scans) == 2
    for (name,) in collect_rows(manifest_df, "report_name"):
        assert_matches_sql_definition(
            spark.read.parquet(f"{folder}/{name}.parquet"), awkward, name
        )


def test_preaggregated_reports_match_standalone_reports_without_grouping_keys(
    spark, awkward
):
    accounts_df, lines_df, _ = books = read_books(spark, awkward)
    full = full_reports(books, by=())
    short = short_reports(books, by=())
    for preaggregated_df, standalone_df in [
        (full["voucher_analysis"](), ledger_reports.voucher_analysis(lines_df, ())),
        (
            full["revenue_sources"](),
            ledger_reports.revenue_sources(lines_df, accounts_df, ()),
        ),
        (short["high_debits"](), anomalies.high_debits(lines_df, ())),
    ]:
        assert collect_rows(preaggregated_df) == collect_rows(standalone_df) != []
