"""Queries for each stage of converting XML statement exports to dated rows and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import statements
from ledgerloom.sources import statement_files, workbooks


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export and return its status, raw labels and raw amount blocks."""
    return statements.parse_statements(statement_files.read_statements(spark, data_dir))


def audit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, malformed, empty or misaligned exports that should be requested again."""
    return statements.audit_statements(read_statements(spark, data_dir))


def pair_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair raw period labels with amount blocks by position."""
    pairs = statements.pair_periods(read_statements(spark, data_dir))
    return pairs.select("statement_id", "period_pos", "label", "block")


def clean_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned label for each period."""
    return statements.clean_period_labels(pair_periods(spark, data_dir)).drop("block")


def extract_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each period's three amounts as raw strings, before numeric parsing."""
    return statements.extract_amounts(pair_periods(spark, data_dir)).drop("label")


def flatten_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each export into one cleaned row per period."""
    df = statements.flatten_statements(read_statements(spark, data_dir))
    return df.select(
        "statement_id", "period_pos", "entity_id", "month", *statements.AMOUNTS
    )


def with_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a totals row to each export's period rows."""
    return statements.with_statement_totals(flatten_statements(spark, data_dir))


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each usable export to workbook bytes."""
    return workbooks.export_workbooks(with_statement_totals(spark, data_dir))


def statement_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert period rows to monthly summaries, inferring the year of each period."""
    return statements.statement_to_summary(read_statements(spark, data_dir)).select(
        "statement_id",
        "period_pos",
        "entity_id",
        "account_code",
        "month",
        "month_no",
        "year",
        "total_debit",
        "total_credit",
        "closing_balance",
        "net_profit_loss",
    )


def cross_check_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each period's debits equal its credits and its balance rolls forward correctly."""
    checked_df = statements.cross_check_periods(statement_to_summary(spark, data_dir))
    return checked_df.drop("month_no", "net_profit_loss")


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between successive exports of the same statement."""
    return statements.statement_restatements(read_statements(spark, data_dir))
