"""Management reports at entity, portfolio and ownership group level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import management, ownership, portfolio
from ledgerloom.sources.tables import read_table, read_tables


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross and net profit using only income and expense accounts."""
    return management.build_income_statement(
        *read_tables(spark, data_dir, "journal_lines", "accounts")
    )


def year_end_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's year-end assets and liabilities."""
    tables = read_tables(
        spark, data_dir, "journal_lines", "accounts", "monthly_summary"
    )
    return management.build_year_end_position(*tables)


def receivables_payables_ageing(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Build the ageing report for receivables and payables outstanding on ``as_of``."""
    lines = read_table(spark, data_dir, "journal_lines")
    return management.receivables_payables_ageing(lines, as_of)


def fiscal_year_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each account by fiscal year (April to March), with category and type subtotals."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    return management.fiscal_year_subtotals(lines, accounts)


def trailing_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and trailing twelve-month totals for each month."""
    return management.trailing_year_growth(
        read_table(spark, data_dir, "monthly_summary")
    )


def portfolio_monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly P&L across the portfolio, reporting loss-making entities and the median."""
    return portfolio.portfolio_monthly_pnl(
        read_table(spark, data_dir, "monthly_summary")
    )


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by annual profit and margin, overall and within their industry."""
    return portfolio.peer_ranking(
        *read_tables(spark, data_dir, "monthly_summary", "entities")
    )


def entity_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's ultimate parent and flag circular ownership chains."""
    return ownership.entity_group_roots(read_table(spark, data_dir, "entities"))


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate annual results for each entity and all of its subsidiaries."""
    tables = read_tables(spark, data_dir, "entities", "journal_lines", "accounts")
    return ownership.group_consolidation(*tables)
