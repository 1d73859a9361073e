"""Table reads and writes, schema conformance, row counts and ad hoc SQL."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.frames import get_earliest_records
from ledgerloom.operators.feed import standardize_feed, valid_lines, validate_feed
from ledgerloom.plans.adhoc import EXPENSE_PAYMENTS_SQL, run_sql
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import scratch_path

FIRST_QUARTER_2024 = {"first_day": date(2024, 1, 1), "last_day": date(2024, 3, 31)}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "journal_lines"
) -> DataFrame:
    """Read a table (the journal by default) with its declared schema."""
    return tables.read_table(spark, data_dir, name)


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all feed rows to the journal schema."""
    feed = standardize_feed(tables.read_feed(spark, data_dir))
    lines = feed.withColumnRenamed("sent_at", "posted_at")
    return tables.conform_table(lines, "transactions", keep=["feed_id"])


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the journal, partitioned by year."""
    return tables.write_table(
        read_table(spark, data_dir), scratch_path(spark, "journal"), "transactions"
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load a journal in two batches: existing lines, then new, valid lines from the feed."""
    feed = tables.read_feed(spark, data_dir)
    lines, accounts = tables.read_tables(spark, data_dir, "journal_lines", "accounts")
    incoming = get_earliest_records(
        valid_lines(validate_feed(feed, accounts)), ["txn_id"], "feed_id"
    )
    output_dir = scratch_path(spark, "journal")
    tables.append_table(lines, output_dir, "transactions")
    return tables.append_table(
        incoming.join(lines, "txn_id", "left_anti"), output_dir, "transactions"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the accounts, journal and summary tables."""
    return tables.table_row_counts(tables.read_books(spark, data_dir)._asdict())


def adhoc_ledger_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = EXPENSE_PAYMENTS_SQL,
    parameters: Mapping[str, Any] = FIRST_QUARTER_2024,
) -> DataFrame:
    """Run an ad hoc SQL query. The default returns a quarter's expense payments by category."""
    return run_sql(spark, data_dir, text, parameters)
