"""Bookkeeping queries that derive postings from measures and compute totals and balances."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import ENTITY_KEYS, ENTITY_PERIOD_KEYS
from ledgerloom.operators import balances, chart, postings
from ledgerloom.sources.tables import read_table, read_tables


def derive_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's latest measures with derived tax, receivables and payables."""
    measures = read_table(spark, data_dir, "monthly_measures")
    return postings.derive_accruals(postings.get_latest_submissions(measures)).drop(
        "submitted_at"
    )


def expand_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each month's measures and accruals into one journal line per posting rule."""
    rules = read_table(spark, data_dir, "posting_rules")
    return postings.expand_postings(derive_accruals(spark, data_dir), rules).drop(
        "base_date", "submission_id"
    )


def attach_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add names from the chart of accounts to the journal lines generated from measures."""
    accounts = read_table(spark, data_dir, "accounts")
    return chart.attach_account_names(expand_postings(spark, data_dir), accounts)


def repair_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's entered account name and its canonical name in the chart of accounts."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    repaired = chart.repair_account_names(lines, accounts)
    return repaired.select(
        "txn_id", "account_code", "entered_name", "account_name", "name_status"
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debits, credits and net amounts by entity and period."""
    return balances.monthly_rollup(read_table(spark, data_dir, "journal_lines"))


def roll_forward_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly opening and closing balances for each entity."""
    return balances.roll_forward_balance(monthly_rollup(spark, data_dir)).select(
        *ENTITY_PERIOD_KEYS,
        "period_no",
        "opening_balance",
        "net_profit_loss",
        "closing_balance"
    )


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless line numbers in posting order at ledger, entity and period level."""
    scopes = {
        "ledger_no": (),
        "entity_no": ENTITY_KEYS,
        "period_line_no": ENTITY_PERIOD_KEYS,
    }
    order_by = ["posted_at", "txn_id"]
    lines = read_table(spark, data_dir, "journal_lines").select(
        *ENTITY_PERIOD_KEYS, *order_by
    )
    return balances.assign_sequence(lines, order_by, scopes).select(
        "txn_id", "entity_id", *scopes
    )


def account_month_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly balances and movements per account, including months with no activity."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    return balances.account_month_balances(lines, accounts)


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each general ledger line with its account's running balance."""
    return balances.account_running_balance(
        read_table(spark, data_dir, "journal_lines")
    )
