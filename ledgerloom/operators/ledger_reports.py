"""Standard reports that aggregate journal lines.

Each is a single aggregation with map-side combining, so large entities are reduced before the
shuffle. Percentages of totals use a window over the aggregated rows, never over lines. Reports
display and match the account name stored on the line; run
`ledgerloom.operators.chart.repair_account_names` first if names have drifted.

Every report is grouped by the ``by`` columns, which default to entity and year. Each also accepts
the output of `ledgerloom.operators.condensing.preaggregate_lines` as its lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.lines import posted_value
from ledgerloom.functions.money import (
    as_money,
    mean_of_cents,
    percent,
    ratio,
    to_cents,
    sum_money,
)
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS, period_index
from ledgerloom.operators.chart import BALANCE_SHEET_TYPES, classify_lines
from ledgerloom.operators.condensing import line_count
from ledgerloom.operators.windows import partition_for_sort

# Default account names matched by the monthly reports.
KEY_EXPENSES = {
    "salaries": "Salaries & Wages",
    "cogs": "Cost of Goods Sold",
    "marketing": "Marketing & Advertising",
    "rent": "Rent & Utilities",
    "interest": "Interest Expense",
    "depreciation": "Depreciation",
}
RECEIVABLE_NAMES = ("Accounts Receivable",)
PAYABLE_NAMES = ("Accounts Payable",)
TAXED_REVENUE_NAMES = ("Sales Revenue", "Service Revenue")
TAX_NAMES = ("Tax Payable",)


def account_type_breakdown(
    lines: DataFrame, accounts: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Count accounts in use and sum debits, credits and net per account type and category."""
    total_debit = sum_money("debit")
    total_credit = sum_money("credit")
    account_totals = lines.groupBy(*by, "account_code").agg(
        total_debit.alias("debit"), total_credit.alias("credit")
    )
    return (
        classify_lines(partition_for_sort(account_totals, by), accounts)
        .groupBy(*by, "account_type", "category")
        .agg(
            F.count("*").alias("accounts"),
            total_debit.alias("total_debit"),
            total_credit.alias("total_credit"),
            as_money(total_credit - total_debit).alias("net_amount"),
        )
        .orderBy(*by, "account_type", F.desc("net_amount"), "category")
    )


def top_expense_accounts(
    lines: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    with_category: bool = True,
) -> DataFrame:
    """List all expense accounts by spend, with their share. The "monthly" average is per line."""
    account_cols = ["account_name", "category"] if with_category else ["account_name"]
    total_expense = sum_money("debit")
    expenses = (
        classify_lines(lines.filter(F.col("debit") > 0), accounts, "Expense")
        .groupBy(*by, *account_cols)
        .agg(
            total_expense.alias("total_expense"), line_count(lines).alias("line_count")
        )
    )
    return (
        _with_share(expenses, by, "total_expense", "pct_of_total_expense")
        .orderBy(*by, F.desc("total_expense"), *account_cols)
        .withColumn("avg_monthly_expense", ratio("total_expense", "line_count"))
        .drop("line_count")
    )


def revenue_sources(
    lines: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    chronological: bool = False,
) -> DataFrame:
    """List income accounts by revenue, with their share. The "monthly" average is per line.

    ``active_period`` runs from the first to the last month name alphabetically, so a full year
    reads ``April → September``, unless ``chronological`` is set.
    """
    first_month = F.min("month")
    last_month = F.max("month")
    if chronological:
        first_month = F.min_by("month", period_index())
        last_month = F.max_by("month", period_index())
    account_revenue = (
        classify_lines(lines.filter(F.col("credit") > 0), accounts, "Income")
        .groupBy(*by, "account_name")
        .agg(
            sum_money("credit").alias("total_revenue"),
            line_count(lines).alias("line_count"),
            F.concat(first_month, F.lit(" → "), last_month).alias("active_period"),
        )
    )
    return (
        _with_share(account_revenue, by, "total_revenue", "revenue_share_pct")
        .orderBy(*by, F.desc("total_revenue"), "account_name")
        .select(
            *by,
            "account_name",
            "total_revenue",
            "revenue_share_pct",
            ratio("total_revenue", "line_count").alias("avg_monthly_revenue"),
            "active_period",
        )
    )


def voucher_analysis(
    lines: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Aggregate line counts and amounts per voucher type. The mean excludes null amounts."""
    non_null_count = line_count(lines, posted_value().isNotNull())
    voucher_totals = lines.groupBy(*by, "voucher_type").agg(
        line_count(lines).alias("transaction_count"),
        sum_money("debit").alias("total_debit"),
        sum_money("credit").alias("total_credit"),
        mean_of_cents(F.sum(to_cents(posted_value())), non_null_count).alias(
            "avg_txn_value"
        ),
    )
    return _with_share(
        voucher_totals, by, "transaction_count", "pct_of_transactions"
    ).orderBy(*by, F.desc("transaction_count"), "voucher_type")


def expense_pivot(
    lines: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    columns: Mapping[str, str] = KEY_EXPENSES,
) -> DataFrame:
    """Pivot monthly debit totals into one column per named account, defaulting to 0."""
    pivot_exprs = {
        column: _sum_for_accounts("debit", [name]) for column, name in columns.items()
    }
    return _aggregate_by_month(
        lines.filter(F.col("txn_type") == "Debit"), by, pivot_exprs
    )


def working_capital(
    lines: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    receivables: Sequence[str] = RECEIVABLE_NAMES,
    payables: Sequence[str] = PAYABLE_NAMES,
) -> DataFrame:
    """Compare each month's new receivables with its new payables.

    The "balances" are one month's flows on one side: settlements are ignored and nothing is
    carried forward. `ledgerloom.operators.balances.account_month_balances` gives true balances.
    """
    flows = {
        "ar_balance": _sum_for_accounts("debit", receivables),
        "ap_balance": _sum_for_accounts("credit", payables),
    }
    net = as_money(F.col("ar_balance") - F.col("ap_balance"))
    return _aggregate_by_month(lines, by, flows).withColumn("net_working_capital", net)


def tax_provision(
    lines: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    revenue: Sequence[str] = TAXED_REVENUE_NAMES,
    tax: Sequence[str] = TAX_NAMES,
) -> DataFrame:
    """Compute each month's tax provision, taxed revenue and effective tax rate."""
    credits = {
        "total_revenue": _sum_for_accounts("credit", revenue),
        "tax_provision": _sum_for_accounts("credit", tax),
    }
    return _aggregate_by_month(lines, by, credits).withColumns(
        {
            "effective_tax_rate_pct": percent("tax_provision", "total_revenue"),
            "net_after_tax": as_money(F.col("total_revenue") - F.col("tax_provision")),
        }
    )


def balance_sheet(
    lines: DataFrame, accounts: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Compute debits minus credits for each asset, liability and equity account that has lines.

    If ``by`` includes ``year``, this is the year's movement, not a cumulative position. A balance
    of exactly 0 counts as a credit balance.
    """
    balance_nature = F.when(F.col("net_balance") > 0, "Debit Balance").otherwise(
        "Credit Balance"
    )
    group_keys = [*by, "account_type", "category", "account_name"]
    return (
        classify_lines(lines, accounts, *BALANCE_SHEET_TYPES)
        .groupBy(*group_keys)
        .agg(as_money(sum_money("debit") - sum_money("credit")).alias("net_balance"))
        .orderBy(*group_keys)
        .withColumn("balance_nature", balance_nature)
    )


def _with_share(
    groups: DataFrame, by: Sequence[str], measure: str, name: str
) -> DataFrame:
    partition_total = F.sum(measure).over(Window.partitionBy(*by))
    with_total = partition_for_sort(groups, by).withColumn(name, partition_total)
    return with_total.withColumn(name, percent(measure, name))


def _sum_for_accounts(amount_col: str, account_names: Sequence[str]) -> Column:
    matches_account = F.col("account_name").isin(*account_names)
    return sum_money(F.when(matches_account, F.col(amount_col)).otherwise(0))


def _aggregate_by_month(
    lines: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by month label, ordering months by their earliest transaction date."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        lines.groupBy(*by, "month")
        .agg(*agg_exprs, F.min("txn_date").alias("first_date"))
        .orderBy(*by, "first_date", "month")
        .drop("first_date")
    )
