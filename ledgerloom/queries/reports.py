"""The 16 standard reports and the anomaly report variants, per entity and year."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import anomalies, ledger_reports, summary_reports
from ledgerloom.sources.tables import read_table, read_tables


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: revenue, expenses, profit, balance and status for each reported month."""
    return summary_reports.monthly_pnl(_read_summary(spark, data_dir))


def profit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: profit and expenses as percentages of each month's revenue."""
    return summary_reports.profit_margins(_read_summary(spark, data_dir))


def account_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: debits, credits and net amount by account type and category."""
    return ledger_reports.account_type_breakdown(
        *_read_lines_and_accounts(spark, data_dir)
    )


def top_expense_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: expense accounts ranked by spend, highest first."""
    return ledger_reports.top_expense_accounts(
        *_read_lines_and_accounts(spark, data_dir)
    )


def revenue_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: income accounts ranked by revenue, highest first."""
    return ledger_reports.revenue_sources(*_read_lines_and_accounts(spark, data_dir))


def cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: year-to-date profit by month."""
    return summary_reports.cumulative_profit(_read_summary(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: change in revenue and profit from the previous reported month."""
    return summary_reports.month_over_month_growth(_read_summary(spark, data_dir))


def month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: each year's months ranked by performance and split into three tiers."""
    return summary_reports.month_ranking(_read_summary(spark, data_dir))


def voucher_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: line count and value by voucher type."""
    return ledger_reports.voucher_analysis(_read_journal_lines(spark, data_dir))


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10: P&L and margin by calendar quarter."""
    return summary_reports.quarterly_performance(_read_summary(spark, data_dir))


def expense_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 11: monthly totals for the six key expenses, pivoted into columns."""
    return ledger_reports.expense_pivot(_read_journal_lines(spark, data_dir))


def working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 12: receivables versus payables raised in each month."""
    return ledger_reports.working_capital(_read_journal_lines(spark, data_dir))


def posting_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 13: lines whose amount exceeds twice their account's average."""
    return anomalies.posting_anomalies(_read_journal_lines(spark, data_dir))


def high_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 13 (short form): the ten largest debits above 1.5 times their account's average."""
    return anomalies.high_debits(_read_journal_lines(spark, data_dir))


def high_debits_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 13 (ledger-wide): all debits above 1.5 times their account's average."""
    return anomalies.find_global_high_debits(_read_journal_lines(spark, data_dir))


def tax_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 14: monthly tax provision and its share of revenue."""
    return ledger_reports.tax_provision(_read_journal_lines(spark, data_dir))


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 15: annual movement on each asset, liability and equity account."""
    return ledger_reports.balance_sheet(*_read_lines_and_accounts(spark, data_dir))


def health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 16: key metrics and ratios, one row per entity and year."""
    lines, accounts = _read_lines_and_accounts(spark, data_dir)
    return summary_reports.health_scorecard(
        _read_summary(spark, data_dir), lines, accounts
    )


def _read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_summary")


def _read_journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_lines")


def _read_lines_and_accounts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "journal_lines", "accounts")
