"""Year-end close: zero out income and expense accounts and post net income to retained earnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.lines import net_credit, debit_credit_totals
from ledgerloom.functions.money import as_money, total
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS, MONTHS
from ledgerloom.operators.chart import (
    PROFIT_AND_LOSS_TYPES,
    attach_account_names,
    classify_lines,
)
from ledgerloom.operators.windows import materialize_numbered
from ledgerloom.plans.ledger_store import LedgerStore
from ledgerloom.plans.running import ControlFailure, report, run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import conform_table, store_table

# The account that each year's net income is posted to.
RETAINED_EARNINGS_ACCOUNT = {
    "account_code": "3002",
    "account_name": "Retained Earnings",
    "account_type": "Equity",
    "category": "Reserves",
}
# The ``change_kind`` of closing entries, so reports can filter them out.
CLOSING = "closing"


def close_financial_years(
    lines: DataFrame, accounts: DataFrame, folder: str
) -> DataFrame:
    """Close the open balances of the `LedgerStore` in ``folder``; return all its closing entries.

    Entries are computed from the stored ledger, including earlier closes, and written as one
    increment. This makes the close idempotent: reruns and retries post no duplicates, and a rerun
    after late-arriving lines posts only the difference. Entry ids count down from -1, reserving
    higher ids for the feed. Also writes the chart, including retained earnings, and the
    ``closing_checks`` results to ``folder``.
    """
    store = LedgerStore(lines.sparkSession, folder)
    chart = materialize(_with_retained_earnings(accounts), "chart")
    _, chart = run_concurrently(
        store.spark,
        lambda: store.open(lines),
        lambda: store_table(chart, folder, "accounts"),
    )
    ledger = store.ledger.current()
    sort_columns = [*ENTITY_YEAR_KEYS, "account_code"]
    entries = materialize_numbered(
        closing_entries(ledger, chart), sort_columns, "entry_no"
    )
    id_offset = ledger.agg(F.least(F.min("txn_id"), F.lit(0))).scalar()
    store.post(entries.withColumn("txn_id", id_offset - F.col("entry_no")), CLOSING)

    closed_ledger = store.ledger.current()
    _validate_close(closed_ledger, chart, folder)
    return closed_ledger.filter(F.col("change_kind") == CLOSING)


def closing_entries(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build balanced December closing entries for each entity and year, without ids.

    No line is generated for an account balance or net income of zero.
    """
    balances = materialize(_compute_open_balances(lines, accounts), "open-balances")
    retained_earnings = balances.groupBy(*ENTITY_YEAR_KEYS).agg(
        *(
            F.lit(RETAINED_EARNINGS_ACCOUNT[name]).alias(name)
            for name in ("account_code", "account_name")
        ),
        (-total("excess_credit")).alias("excess_credit"),
    )
    excess_credit = F.col("excess_credit")
    entries = attach_account_names(balances, accounts).unionByName(
        retained_earnings.filter(excess_credit != 0)
    )
    return entries.select(
        *ENTITY_YEAR_KEYS,
        "account_code",
        "account_name",
        F.make_date("year", F.lit(12), F.lit(31)).alias("txn_date"),
        F.lit(MONTHS[-1]).alias("month"),
        F.when(excess_credit > 0, "Debit").otherwise("Credit").alias("txn_type"),
        as_money(F.greatest(excess_credit, F.lit(0))).alias("debit"),
        as_money(F.greatest(-excess_credit, F.lit(0))).alias("credit"),
        F.lit("Year-end close").alias("description"),
        F.lit("Journal").alias("voucher_type"),
    )


def _compute_open_balances(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    accounts_to_close = accounts.filter(
        F.col("account_code") != RETAINED_EARNINGS_ACCOUNT["account_code"]
    )
    return (
        classify_lines(lines, accounts_to_close, *PROFIT_AND_LOSS_TYPES)
        .groupBy(*ENTITY_YEAR_KEYS, "account_code")
        .agg(total(net_credit()).alias("excess_credit"))
        .filter("excess_credit != 0")
    )


def _with_retained_earnings(accounts: DataFrame) -> DataFrame:
    is_retained_earnings = (
        F.col("account_code") == RETAINED_EARNINGS_ACCOUNT["account_code"]
    )
    new_account = accounts.agg(
        (F.coalesce(F.max("account_id"), F.lit(0)) + 1).alias("account_id"),
        *(
            F.lit(value).alias(name)
            for name, value in RETAINED_EARNINGS_ACCOUNT.items()
        ),
        F.count_if(is_retained_earnings).alias("present"),
    )
    return conform_table(accounts, "accounts").union(
        new_account.filter("present = 0").drop("present")
    )


def _validate_close(ledger: DataFrame, accounts: DataFrame, folder: str) -> None:
    closing_totals = (
        ledger.filter(F.col("change_kind") == CLOSING)
        .groupBy(*ENTITY_YEAR_KEYS)
        .agg(*debit_credit_totals())
    )
    checks = closing_totals.agg(
        F.count("*").alias("closed_years"),
        F.count_if(F.col("total_debit") != F.col("total_credit")).alias(
            "unbalanced_years"
        ),
    ).withColumn(
        "open_accounts",
        _compute_open_balances(ledger, accounts).agg(F.count("*")).scalar(),
    )
    result = report(checks, folder, "closing_checks").first()
    if result.unbalanced_years or result.open_accounts:
        raise ControlFailure(f"The close is incomplete: {result.asDict()}")
