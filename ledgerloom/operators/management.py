"""Per-entity management reports based on accounting conventions and calendar periods."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.frames import get_latest_records
from ledgerloom.functions.lines import net_credit, net_debit, debit_credit_totals
from ledgerloom.functions.money import (
    as_money,
    null_to_zero,
    percent,
    ratio,
    total,
    totals,
)
from ledgerloom.functions.periods import (
    ENTITY_PERIOD_KEYS,
    ENTITY_YEAR_KEYS,
    is_calendar_month,
    month_number,
    period_index,
)
from ledgerloom.operators.chart import PROFIT_AND_LOSS_TYPES, classify_lines

# Default account codes used by these reports.
COST_OF_GOODS_CODE = "5001"
RECEIVABLES_CODE = "1002"
PAYABLES_CODE = "2001"

# Ageing buckets, mapped to their inclusive lower bound in days.
AGE_BUCKETS = {"days_0_30": 0, "days_31_60": 31, "days_61_90": 61, "days_over_90": 91}


def earned_revenue() -> Column:
    """Sum credits minus debits on income accounts. Requires classified lines."""
    return total(F.when(F.col("account_type") == "Income", net_credit()))


def incurred_expenses() -> Column:
    """Sum debits minus credits on expense accounts. Requires classified lines."""
    return total(F.when(F.col("account_type") == "Expense", net_debit()))


def get_latest_monthly_summaries(summary: DataFrame) -> DataFrame:
    """Return the latest summary for each entity and calendar month."""
    return get_latest_records(
        summary.filter(is_calendar_month()), ENTITY_PERIOD_KEYS, "summary_id"
    )


def build_income_statement(
    lines: DataFrame, accounts: DataFrame, cogs_code: str = COST_OF_GOODS_CODE
) -> DataFrame:
    """Compute monthly profit and loss from income and expense accounts only."""
    is_cogs = (F.col("account_type") == "Expense") & (
        F.col("account_code") == cogs_code
    )
    revenue = F.col("revenue")
    return (
        classify_lines(lines, accounts, *PROFIT_AND_LOSS_TYPES)
        .groupBy(*ENTITY_PERIOD_KEYS)
        .agg(
            earned_revenue().alias("revenue"),
            total(F.when(is_cogs, net_debit())).alias("cogs"),
            incurred_expenses().alias("expenses"),
        )
        .withColumns(
            {
                "gross_profit": as_money(revenue - F.col("cogs")),
                "net_profit": as_money(revenue - F.col("expenses")),
                "net_margin_pct": percent(revenue - F.col("expenses"), revenue),
            }
        )
    )


def build_year_end_position(
    lines: DataFrame, accounts: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute cumulative year-end assets, liabilities and equity, with the last reported balance."""
    account_type = F.col("account_type")
    positions = {
        "total_assets": F.when(account_type == "Asset", net_debit()),
        "total_liabilities": F.when(account_type == "Liability", net_credit()),
        "total_equity": F.when(account_type == "Equity", net_credit()),
    }
    movements = (
        lines.join(
            accounts.select("account_code", "account_type"), "account_code", "left"
        )
        .groupBy(*ENTITY_YEAR_KEYS)
        .agg(*(total(amount).alias(name) for name, amount in positions.items()))
    )
    closing_balances = summary.groupBy(*ENTITY_YEAR_KEYS).agg(
        F.max_by("closing_balance", "summary_id").alias("last_closing_balance")
    )
    cumulative_window = Window.partitionBy("entity_id").orderBy("year")
    return (
        movements.join(closing_balances, list(ENTITY_YEAR_KEYS), "full")
        .withColumns(
            {
                name: as_money(null_to_zero(F.sum(name).over(cumulative_window)))
                for name in positions
            }
        )
        .select(
            *ENTITY_YEAR_KEYS,
            *positions,
            ratio("total_liabilities", "total_assets").alias("debt_to_asset_ratio"),
            "last_closing_balance",
        )
    )


def receivables_payables_ageing(
    lines: DataFrame,
    as_of: date,
    receivables_code: str = RECEIVABLES_CODE,
    payables_code: str = PAYABLES_CODE,
) -> DataFrame:
    """Bucket outstanding charges by age, applying settlements to the oldest charges first (FIFO).

    The amount outstanding at or above a given age is those charges less all settlements, floored
    at 0. Each bucket is the difference of two such amounts, so lines need no sorting or matching.
    """
    account_code = F.col("account_code")
    aged_lines = lines.filter(
        account_code.isin(receivables_code, payables_code)
        & (F.col("txn_date") <= as_of)
    ).select(
        "entity_id",
        "account_code",
        F.when(account_code == receivables_code, net_debit())
        .otherwise(net_credit())
        .alias("amount"),
        F.datediff(F.lit(as_of), "txn_date").alias("age"),
    )
    amount = F.col("amount")
    cumulative_unpaid = [
        F.greatest(
            total(F.when((amount < 0) | (F.col("age") >= min_age), amount)), F.lit(0)
        )
        for min_age in AGE_BUCKETS.values()
    ]
    buckets = [
        as_money(unpaid - older_unpaid).alias(name)
        for name, unpaid, older_unpaid in zip(
            AGE_BUCKETS, cumulative_unpaid, [*cumulative_unpaid[1:], F.lit(0)]
        )
    ]
    return aged_lines.groupBy("entity_id", "account_code").agg(
        *buckets, F.greatest(-total(amount), F.lit(0)).alias("unapplied")
    )


def fiscal_year_subtotals(
    lines: DataFrame, accounts: DataFrame, first_month: int = 4
) -> DataFrame:
    """Roll up fiscal year totals by account (``level`` 3), category (2), type (1) and overall (0).

    A fiscal year is named after the calendar year in which it starts.
    """
    group_keys = ["entity_id", "fiscal_year"]
    hierarchy_cols = ["account_type", "category", "account_code"]
    fiscal_year = F.col("year") - (month_number() < first_month).cast("int")
    # Pre-aggregate by account so that only the totals are replicated for each grouping set.
    account_totals = (
        lines.filter(is_calendar_month())
        .groupBy("entity_id", fiscal_year.alias("fiscal_year"), "account_code")
        .agg(F.count("*").alias("line_count"), *debit_credit_totals())
    )
    grouping_sets = [
        [*group_keys, *hierarchy_cols[:level]]
        for level in range(len(hierarchy_cols) + 1)
    ]
    level = len(hierarchy_cols) - sum(
        F.grouping(name).cast("int") for name in hierarchy_cols
    )
    measure_cols = ["line_count", "total_debit", "total_credit"]
    return (
        classify_lines(account_totals, accounts)
        .groupingSets(grouping_sets, *group_keys, *hierarchy_cols)
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            *totals("total_debit", "total_credit"),
        )
        .select(*group_keys, "level", *hierarchy_cols, *measure_cols)
    )


def trailing_year_growth(summary: DataFrame) -> DataFrame:
    """Compute year-over-year growth and trailing 12-month totals by calendar range, not row count."""
    entity_window = Window.partitionBy("entity_id").orderBy("period")
    prior_year_window = entity_window.rangeBetween(-12, -12)
    ttm_window = entity_window.rangeBetween(-11, 0)
    growth = F.col("revenue") - F.col("prior_year_revenue")
    return (
        get_latest_monthly_summaries(summary)
        .withColumns({"period": period_index(), "revenue": F.col("total_credit")})
        .withColumn("prior_year_revenue", F.max("revenue").over(prior_year_window))
        .select(
            *ENTITY_PERIOD_KEYS,
            "revenue",
            "prior_year_revenue",
            percent(growth, "prior_year_revenue", places=1).alias("yoy_growth_pct"),
            F.count("*").over(ttm_window).cast("int").alias("ttm_months"),
            as_money(F.sum("revenue").over(ttm_window)).alias("ttm_revenue"),
            as_money(F.sum("net_profit_loss").over(ttm_window)).alias("ttm_profit"),
        )
    )
