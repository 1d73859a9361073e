"""Cross-entity comparisons. Month and year groups are large because they span every entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import as_money, percent, total
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS, period_index, year_and_month
from ledgerloom.operators.group_totals import with_group_totals
from ledgerloom.operators.management import get_latest_monthly_summaries
from ledgerloom.operators.windows import (
    group_size,
    rank,
    row_number,
    with_ordered_windows,
)
from ledgerloom.sources.scratch import materialize

UNKNOWN_INDUSTRY = "Unknown"


def with_industry(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the entity's ``industry``, or ``Unknown`` if it is null or the entity is not found."""
    joined = df.join(entities.select("entity_id", "industry"), "entity_id", "left")
    return joined.fillna({"industry": UNKNOWN_INDUSTRY})


def portfolio_monthly_pnl(summary: DataFrame) -> DataFrame:
    """Compute monthly profit and loss across all entities, with the exact (lower) median profit."""
    monthly_results = get_latest_monthly_summaries(summary).select(
        period_index().alias("period"),
        "entity_id",
        "total_credit",
        "total_debit",
        F.col("net_profit_loss").alias("profit"),
    )
    sort_keys = ["profit", "entity_id"]
    ranked = with_ordered_windows(
        materialize(monthly_results, "monthly-results"),
        ["period"],
        {"place": row_number(sort_keys), "entities": group_size(sort_keys)},
    )
    is_median_row = F.col("place") == F.ceil(F.col("entities") / 2)
    monthly_totals = ranked.groupBy("period").agg(
        F.count("*").alias("entity_count"),
        F.count_if(F.col("profit") < 0).alias("loss_entities"),
        total("total_credit").alias("total_revenue"),
        total("total_debit").alias("total_expenses"),
        total("profit").alias("net_profit"),
        percent(total("profit"), total("total_credit")).alias("profit_margin_pct"),
        F.max(F.when(is_median_row, F.col("profit"))).alias("median_profit"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_profit = as_money(F.sum("net_profit").over(Window.orderBy("period")))
    return monthly_totals.select(
        *year_and_month("period"),
        *monthly_totals.drop("period").columns,
        cumulative_profit.alias("cumulative_profit"),
    )


def peer_ranking(summary: DataFrame, entities: DataFrame) -> DataFrame:
    """Rank entities by annual profit, overall and by industry, with entity and industry margins."""
    annual_results = summary.groupBy(*ENTITY_YEAR_KEYS).agg(
        total("net_profit_loss").alias("annual_profit"),
        total("total_credit").alias("revenue"),
    )
    peers = materialize(
        with_industry(annual_results, entities), "annual-results"
    ).withColumn("by_profit", -F.col("annual_profit"))
    industry_keys = ["year", "industry"]
    profit_rank = rank(["by_profit"])
    with_industry_totals = with_group_totals(
        peers,
        industry_keys,
        {
            "industry_profit": F.sum("annual_profit"),
            "industry_revenue": F.sum("revenue"),
        },
    )
    ranked = with_ordered_windows(
        with_industry_totals, industry_keys, {"industry_rank": profit_rank}, basis=peers
    )
    ranked = with_ordered_windows(
        ranked, ["year"], {"overall_rank": profit_rank}, basis=peers
    )
    return ranked.select(
        *ENTITY_YEAR_KEYS,
        "industry",
        "annual_profit",
        "overall_rank",
        "industry_rank",
        percent("annual_profit", "revenue").alias("margin_pct"),
        percent("industry_profit", "industry_revenue").alias("industry_margin_pct"),
    )
