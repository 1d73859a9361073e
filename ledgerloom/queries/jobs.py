"""Batch job entry points. Each run writes to a new scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import ENTITY_PERIOD_KEYS
from ledgerloom.plans import (
    audit_trail,
    clean_ledger,
    database,
    ledger_store,
    report_pack,
    statement_jobs,
    summary_refresh,
    year_end_close,
)
from ledgerloom.sources.scratch import scratch_path
from ledgerloom.sources.statement_files import read_statements
from ledgerloom.sources.tables import read_books, read_feed, read_table, read_tables


def convert_statements_to_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a workbook for each usable export and return the worksheet rows."""
    exports = read_statements(spark, data_dir)
    output_dir = scratch_path(spark, "workbooks")
    return statement_jobs.convert_statements_to_workbooks(exports, output_dir)


def statements_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full-ledger exports as the monthly summary and return the validated P&L."""
    exports = read_statements(spark, data_dir)
    output_dir = scratch_path(spark, "statement-reports")
    return statement_jobs.statements_to_reports(exports, output_dir)


def statements_to_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load single-account exports as a journal and return its lines."""
    exports = read_statements(spark, data_dir)
    accounts = read_table(spark, data_dir, "accounts")
    output_dir = scratch_path(spark, "statement-journal")
    return statement_jobs.statements_to_journal(exports, accounts, output_dir).select(
        "entity_id",
        "account_code",
        "year",
        "month",
        "txn_type",
        "txn_date",
        "account_name",
        "debit",
        "credit",
        "statement_id",
    )


def statements_to_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a database, workbooks and all 16 reports from exports and return the scorecard."""
    exports = read_statements(spark, data_dir)
    accounts = read_table(spark, data_dir, "accounts")
    output_dir = scratch_path(spark, "statement-books")
    return statement_jobs.statements_to_report_pack(exports, accounts, output_dir)


def build_ledger_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-table database from the monthly measures and return its journal."""
    inputs = read_tables(
        spark, data_dir, "monthly_measures", "posting_rules", "accounts"
    )
    books = database.build_ledger_database(*inputs, scratch_path(spark, "database"))
    return books.transactions.select(
        *ENTITY_PERIOD_KEYS,
        "line_no",
        "txn_date",
        "account_code",
        "account_name",
        "txn_type",
        "debit",
        "credit",
        "description",
        "voucher_type",
    )


def build_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the database, publish the 16 short-form reports and return the scorecard."""
    inputs = read_tables(
        spark, data_dir, "monthly_measures", "posting_rules", "accounts"
    )
    return database.build_and_report(*inputs, scratch_path(spark, "database"))


def load_ledger_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts, journal and summary with constraint checks and return the control totals."""
    source_books = database.read_source_books(spark, data_dir)
    return database.load_ledger_tables(source_books, scratch_path(spark, "database"))


def run_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 16 full reports and return their manifest."""
    return report_pack.run_report_pack(
        read_books(spark, data_dir), scratch_path(spark, "reports")
    )


def run_short_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 16 short-form reports and return their manifest."""
    books = read_books(spark, data_dir)
    output_dir = scratch_path(spark, "reports")
    return report_pack.run_report_pack(books, output_dir, short=True)


def load_journal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid feed lines to a stored ledger and return each feed row's load status."""
    feed = read_feed(spark, data_dir)
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    return ledger_store.load_journal_feed(
        feed, lines, accounts, scratch_path(spark, "ledger")
    )


def merge_journal_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a stored ledger and return every line with its change type."""
    feed = read_feed(spark, data_dir)
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    output_dir = scratch_path(spark, "ledger")
    return ledger_store.merge_journal_corrections(
        feed, lines, accounts, output_dir
    ).select(
        "txn_id",
        "entity_id",
        "txn_date",
        "month",
        "year",
        "account_code",
        "debit",
        "credit",
        "change_kind",
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, first_cut: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Summarize the ledger as of a cutoff, apply later entries and return the changes."""
    output_dir = scratch_path(spark, "summary")
    return summary_refresh.refresh_monthly_summary(
        spark, data_dir, output_dir, first_cut
    )


def build_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired, deduplicated ledger and return the outcome for each line."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    return clean_ledger.build_clean_ledger(
        lines, accounts, scratch_path(spark, "clean-ledger")
    )


def close_financial_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close all years to retained earnings in a stored ledger and return the closing entries."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    entries = year_end_close.close_financial_years(
        lines, accounts, scratch_path(spark, "ledger")
    )
    return entries.select(
        "entity_id",
        "year",
        "account_code",
        "account_name",
        "txn_date",
        "debit",
        "credit",
    )


def journal_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the journal history and return each version's validity period and changed fields."""
    feed = read_feed(spark, data_dir)
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    output_dir = scratch_path(spark, "audit-trail")
    return audit_trail.journal_audit_trail(feed, lines, accounts, output_dir).select(
        "txn_id",
        "version_no",
        "feed_id",
        "valid_from",
        "valid_to",
        *ENTITY_PERIOD_KEYS,
        "account_code",
        "debit",
        "credit",
        "changed_fields",
    )
