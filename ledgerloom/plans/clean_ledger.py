"""Build a validated reporting database from the stored journal."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.lines import debit_credit_totals
from ledgerloom.operators.balances import OPENING_BALANCE, summarize_journal
from ledgerloom.operators.ledger_cleaning import (
    STANDARDIZED_TEXT_COLUMNS,
    sort_out_lines,
)
from ledgerloom.plans.running import ControlFailure, report, run_concurrently
from ledgerloom.sources.publication import database_publication
from ledgerloom.sources.tables import conform_table, store_table, write_table


def build_clean_ledger(
    lines: DataFrame,
    accounts: DataFrame,
    output: str,
    opening: Decimal = OPENING_BALANCE,
) -> DataFrame:
    """Write clean and repaired lines to a database, and rejected lines to ``quarantine``.

    Quarantined lines keep their original values and get a ``reason``. The ``control_totals`` of
    both tables must add up to the source's, or the output is not finalized. Returns each line's
    ``outcome`` (see `sort_out_lines`), plus the stored text columns and amounts of accepted lines.
    """
    spark, lines = lines.sparkSession, conform_table(lines, "transactions")
    accepted_df, rejected_df = sort_out_lines(lines, accounts)
    with database_publication(spark, output):
        ledger_df, quarantine_df, _ = run_concurrently(
            spark,
            lambda: store_table(accepted_df, output, "transactions", keep=["outcome"]),
            lambda: write_table(rejected_df, output, "quarantine"),
            lambda: store_table(accounts, output, "accounts"),
        )
        run_concurrently(
            spark,
            lambda: store_table(
                summarize_journal(ledger_df, opening), output, "monthly_summary"
            ),
            lambda: _check_totals(
                output, source=lines, ledger=ledger_df, quarantine=quarantine_df
            ),
        )
    rejected_outcomes_df = quarantine_df.select(
        "txn_id", F.col("reason").alias("outcome"), "original_txn_id"
    )
    accepted_outcomes_df = ledger_df.select(
        "txn_id", "outcome", *STANDARDIZED_TEXT_COLUMNS, "debit", "credit"
    )
    return union_all([rejected_outcomes_df, accepted_outcomes_df])


def _check_totals(output: str, **tables: DataFrame) -> None:
    totals_df = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *debit_credit_totals(),
        )
        for name, df in tables.items()
    )
    totals = {
        name: metrics
        for name, *metrics in report(totals_df, output, "control_totals").collect()
    }
    if totals["source"] != [
        a + b for a, b in zip(totals["ledger"], totals["quarantine"])
    ]:
        raise ControlFailure(f"Rows, debits and credits do not add up: {totals}")
