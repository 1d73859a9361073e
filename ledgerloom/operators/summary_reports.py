"""Standard reports built on the monthly summary.

Figures are used as reported. "Revenue" is a month's total credit and "expenses" its total debit,
across all account types; for true profit, use
`ledgerloom.operators.management.build_income_statement`. Months are ordered by ``summary_id``
(load order), then by ``entity_id``.

Every report is computed within the groups defined by ``by``, which defaults to entity and year.
``by=()`` treats the whole input as a single group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.lines import month_status
from ledgerloom.functions.money import (
    as_money,
    from_cents,
    mean,
    percent,
    ratio,
    to_cents,
    sum_money,
)
from ledgerloom.functions.periods import (
    ENTITY_YEAR_KEYS,
    get_load_order_columns,
    quarter_name,
)
from ledgerloom.operators.chart import classify_lines
from ledgerloom.operators.windows import (
    group_size,
    lag,
    rank,
    row_number,
    running_sum,
    with_ordered_windows,
)

# Performance tier labels, ordered from best to worst.
TIER_LABELS = ("High Performance", "Average", "Needs Improvement")


def monthly_pnl(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return monthly revenue, expenses, profit, balance and status, plus the ``keep`` columns."""
    return summary.select(
        *_month_key_columns([*by, "year"]),
        F.col("total_credit").alias("total_revenue"),
        F.col("total_debit").alias("total_expenses"),
        F.col("net_profit_loss").alias("net_profit"),
        "closing_balance",
        month_status("net_profit_loss").alias("month_status"),
        *keep,
    ).orderBy(*by, *get_load_order_columns(summary, by))


def profit_margins(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Return monthly profit and expenses as percentages of revenue; null if there is no revenue."""
    return summary.orderBy(*by, *get_load_order_columns(summary, by)).select(
        *_month_key_columns(by),
        F.col("total_credit").alias("revenue"),
        F.col("net_profit_loss").alias("net_profit"),
        percent("net_profit_loss", "total_credit").alias("profit_margin_pct"),
        percent("total_debit", "total_credit").alias("expense_ratio_pct"),
    )


def cumulative_profit(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Compute the running profit per group, starting from 0 rather than the opening balance."""
    order = get_load_order_columns(summary, by)
    window_functions = {
        "running_cents": running_sum(to_cents("net_profit_loss"), order)
    }
    return (
        with_ordered_windows(summary, by, window_functions, will_sort=True)
        .orderBy(*by, *order)
        .select(
            *_month_key_columns([*by, "year"]),
            F.col("total_credit").alias("monthly_revenue"),
            F.col("total_debit").alias("monthly_expense"),
            F.col("net_profit_loss").alias("monthly_net"),
            from_cents("running_cents").alias("cumulative_profit"),
            "closing_balance",
        )
    )


def month_over_month_growth(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Compute growth against the previous reported month, even if the two are not consecutive.

    Profit growth is relative to the absolute previous profit, so a shrinking loss is positive.
    """
    order = get_load_order_columns(summary, by)
    window_functions = {
        "prev_month_revenue": lag("total_credit", order),
        "prev_profit": lag("net_profit_loss", order),
    }
    revenue_change = F.col("total_credit") - F.col("prev_month_revenue")
    profit_change = F.col("net_profit_loss") - F.col("prev_profit")
    return (
        with_ordered_windows(summary, by, window_functions, will_sort=True)
        .orderBy(*by, *order)
        .select(
            *_month_key_columns(by),
            F.col("total_credit").alias("revenue"),
            "prev_month_revenue",
            as_money(revenue_change).alias("revenue_change"),
            percent(revenue_change, "prev_month_revenue", places=1).alias(
                "revenue_growth_pct"
            ),
            F.col("net_profit_loss").alias("net_profit"),
            percent(profit_change, F.abs("prev_profit"), places=1).alias(
                "profit_growth_pct"
            ),
        )
    )


def month_ranking(
    summary: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    labels: Sequence[str] = TIER_LABELS,
) -> DataFrame:
    """Rank months by profit and by revenue, and bucket them by profit into one tier per label.

    Tied months share a rank but may fall in different tiers, where ties are broken by load order.
    """
    order = get_load_order_columns(summary, by)
    with_sort_keys_df = summary.withColumns(
        {"by_profit": -F.col("net_profit_loss"), "by_revenue": -F.col("total_credit")}
    )
    window_functions = {
        "profit_rank": rank(["by_profit"]),
        "revenue_rank": rank(["by_revenue"]),
        "place": row_number(["by_profit", *order]),
        "months": group_size(["by_profit", *order]),
    }
    tier = _assign_tier(F.col("place"), F.col("months"), len(labels))
    return (
        with_ordered_windows(with_sort_keys_df, by, window_functions, will_sort=True)
        .orderBy(*by, "place")
        .select(
            *_month_key_columns(by),
            F.col("net_profit_loss").alias("net_profit"),
            F.col("total_credit").alias("revenue"),
            F.col("profit_rank").cast("int"),
            F.col("revenue_rank").cast("int"),
            tier.alias("performance_tier"),
            F.element_at(F.lit(list(labels)), tier).alias("performance_label"),
        )
    )


def quarterly_performance(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS, unknown: str | None = None
) -> DataFrame:
    """Compute totals and margin per calendar quarter. Unrecognized months map to ``unknown``."""
    revenue = sum_money("total_credit")
    profit = sum_money("net_profit_loss")
    return (
        summary.groupBy(
            *by, F.coalesce(quarter_name(), F.lit(unknown)).alias("quarter")
        )
        .agg(
            revenue.alias("quarterly_revenue"),
            sum_money("total_debit").alias("quarterly_expenses"),
            profit.alias("quarterly_profit"),
            percent(profit, revenue).alias("profit_margin_pct"),
            F.count("*").alias("months_included"),
        )
        .orderBy(*by, "quarter")
    )


def annual_results(
    summary: DataFrame, by: Sequence[str] = ENTITY_YEAR_KEYS, year_end: str = "highest"
) -> DataFrame:
    """Compute the scorecard metrics that depend only on the summary.

    ``year_end_balance`` is the ``highest`` (default) or ``last`` closing balance, per ``year_end``.
    """
    balance_exprs = {
        "highest": F.max("closing_balance"),
        "last": F.max_by(
            "closing_balance", F.struct(*get_load_order_columns(summary, by))
        ),
    }
    revenue = sum_money("total_credit")
    profit = sum_money("net_profit_loss")
    return summary.groupBy(*by).agg(
        revenue.alias("annual_revenue"),
        sum_money("total_debit").alias("annual_expenses"),
        profit.alias("annual_profit"),
        percent(profit, revenue).alias("net_profit_margin_pct"),
        mean("net_profit_loss").alias("avg_monthly_profit"),
        F.max("net_profit_loss").alias("best_month_profit"),
        F.min("net_profit_loss").alias("worst_month_profit"),
        balance_exprs[year_end].alias("year_end_balance"),
        F.when(profit > 0, "PROFITABLE YEAR")
        .otherwise("LOSS YEAR")
        .alias("year_status"),
    )


def health_scorecard(
    summary: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    year_end: str = "highest",
    conventional_ratio: bool = False,
) -> DataFrame:
    """Join `annual_results` with each group's net movement on assets and liabilities.

    Despite its name, ``debt_to_asset_ratio`` is assets over liabilities, for compatibility with
    existing consumers. Set ``conventional_ratio`` to get liabilities over assets.
    """

    def compute_net_movement(
        account_type: str, increase_col: str, decrease_col: str
    ) -> Column:
        matches_type = F.col("account_type") == account_type
        increases, decreases = (
            sum_money(F.when(matches_type, F.col(name)))
            for name in (increase_col, decrease_col)
        )
        return as_money(increases - decreases)

    assets = compute_net_movement("Asset", "debit", "credit")
    liabilities = compute_net_movement("Liability", "credit", "debit")
    debt_ratio = (
        ratio(liabilities, assets) if conventional_ratio else ratio(assets, liabilities)
    )
    position_df = (
        classify_lines(lines, accounts, "Asset", "Liability")
        .groupBy(*by)
        .agg(
            assets.alias("total_assets"),
            liabilities.alias("total_liabilities"),
            debt_ratio.alias("debt_to_asset_ratio"),
        )
    )
    # With no grouping columns, each side of the join is a single row.
    scorecard_df = annual_results(summary, by, year_end).join(
        position_df, list(by) or F.lit(True), "left"
    )
    return scorecard_df.select(
        *scorecard_df.drop("year_status").columns, "year_status"
    ).orderBy(*by, "year_status")


def _month_key_columns(by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(["summary_id", *by, "month"]))


def _assign_tier(row_num: Column, row_count: Column, num_tiers: int) -> Column:
    """Map a row number to a tier, like ``ntile``: split evenly, with extra rows in early tiers."""
    base_size = F.floor(row_count / num_tiers)
    remainder = row_count % num_tiers
    upper_bounds = [
        tier * base_size + F.least(F.lit(tier), remainder)
        for tier in range(1, num_tiers)
    ]
    return sum(((row_num > bound).cast("int") for bound in upper_bounds), F.lit(1))
