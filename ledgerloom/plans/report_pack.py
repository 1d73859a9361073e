"""The pack of sixteen standard reports, in a full and a short form."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS
from ledgerloom.operators.anomalies import high_debits, posting_anomalies
from ledgerloom.operators.condensing import preaggregate_lines
from ledgerloom.operators.ledger_reports import (
    account_type_breakdown,
    balance_sheet,
    expense_pivot,
    revenue_sources,
    tax_provision,
    top_expense_accounts,
    voucher_analysis,
    working_capital,
)
from ledgerloom.operators.summary_reports import (
    annual_results,
    cumulative_profit,
    health_scorecard,
    month_over_month_growth,
    month_ranking,
    monthly_pnl,
    profit_margins,
    quarterly_performance,
)
from ledgerloom.plans.running import report, run_concurrently
from ledgerloom.sources.publication import publication
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Books, write_table

# Maps report names to lazy builders, in report number order.
ReportPack = Mapping[str, Callable[[], DataFrame]]

# Performance tier labels for the short reports.
SHORT_TIER_LABELS = ("High", "Average", "Low")


def full_reports(books: Books, by: Sequence[str] = ENTITY_YEAR_KEYS) -> ReportPack:
    """Return builders for the sixteen reports.

    The journal is pre-aggregated eagerly; only report 13 (``posting_anomalies``) rescans it.
    """
    return _get_report_builders(books, _materialize_condensed_lines(books, by), by)


def _get_report_builders(
    books: Books, lines: DataFrame, by: Sequence[str]
) -> ReportPack:
    accounts, journal, summary = books
    return {
        "monthly_pnl": partial(monthly_pnl, summary, by),
        "profit_margins": partial(profit_margins, summary, by),
        "account_type_breakdown": partial(account_type_breakdown, lines, accounts, by),
        "top_expense_accounts": partial(top_expense_accounts, lines, accounts, by),
        "revenue_sources": partial(revenue_sources, lines, accounts, by),
        "cumulative_profit": partial(cumulative_profit, summary, by),
        "month_over_month_growth": partial(month_over_month_growth, summary, by),
        "month_ranking": partial(month_ranking, summary, by),
        "voucher_analysis": partial(voucher_analysis, lines, by),
        "quarterly_performance": partial(quarterly_performance, summary, by),
        "expense_pivot": partial(expense_pivot, lines, by),
        "working_capital": partial(working_capital, lines, by),
        "posting_anomalies": partial(posting_anomalies, journal, by, condensed=lines),
        "tax_provision": partial(tax_provision, lines, by),
        "balance_sheet": partial(balance_sheet, lines, accounts, by),
        "health_scorecard": partial(health_scorecard, summary, lines, accounts, by),
    }


def short_reports(books: Books, by: Sequence[str] = ENTITY_YEAR_KEYS) -> ReportPack:
    """Return builders for the short reports, which have fewer columns and shorter column names.

    Three reports also differ in logic: expenses are not grouped by category, unrecognized month
    names are assigned to Q4, and the ten highest debits replace the anomalies.
    """
    preaggregated = _materialize_condensed_lines(books, by)
    builders = _get_report_builders(books, preaggregated, by)
    return {
        "monthly_pnl": _make_short_report_builder(
            builders["monthly_pnl"],
            ["month_status"],
            total_revenue="revenue",
            total_expenses="expenses",
            closing_balance="balance",
        ),
        "profit_margins": _make_short_report_builder(
            builders["profit_margins"], ["revenue", "net_profit"]
        ),
        "account_type_breakdown": _make_short_report_builder(
            builders["account_type_breakdown"], ["accounts"]
        ),
        "top_expense_accounts": _make_short_report_builder(
            partial(builders["top_expense_accounts"], with_category=False),
            ["avg_monthly_expense"],
            pct_of_total_expense="pct_of_total",
        ),
        "revenue_sources": _make_short_report_builder(
            builders["revenue_sources"], ["avg_monthly_revenue", "active_period"]
        ),
        "cumulative_profit": _make_short_report_builder(
            builders["cumulative_profit"], ["monthly_revenue", "monthly_expense"]
        ),
        "month_over_month_growth": _make_short_report_builder(
            builders["month_over_month_growth"],
            ["prev_month_revenue", "revenue_change", "net_profit"],
            revenue_growth_pct="revenue_mom_pct",
            profit_growth_pct="profit_mom_pct",
        ),
        "month_ranking": _make_short_report_builder(
            partial(builders["month_ranking"], labels=SHORT_TIER_LABELS),
            ["revenue", "revenue_rank", "performance_tier"],
            performance_label="tier",
        ),
        "voucher_analysis": _make_short_report_builder(
            builders["voucher_analysis"],
            ["avg_txn_value"],
            transaction_count="txns",
            pct_of_transactions="pct_of_txns",
        ),
        "quarterly_performance": _make_short_report_builder(
            partial(builders["quarterly_performance"], unknown="Q4"),
            ["months_included"],
            quarterly_revenue="revenue",
            quarterly_expenses="expenses",
            quarterly_profit="profit",
            profit_margin_pct="margin_pct",
        ),
        "expense_pivot": _make_short_report_builder(
            builders["expense_pivot"], ["interest", "depreciation"]
        ),
        "working_capital": _make_short_report_builder(
            builders["working_capital"], [], ar_balance="ar", ap_balance="ap"
        ),
        "high_debits": partial(
            high_debits, books.transactions, by, condensed=preaggregated
        ),
        "tax_provision": _make_short_report_builder(
            builders["tax_provision"],
            ["net_after_tax"],
            total_revenue="revenue",
            tax_provision="tax",
        ),
        "balance_sheet": _make_short_report_builder(
            builders["balance_sheet"], ["balance_nature"]
        ),
        "health_scorecard": partial(_build_short_scorecard, books.monthly_summary, by),
    }


def publish_reports(
    spark: SparkSession, pack: ReportPack, output: str
) -> dict[str, DataFrame]:
    """Write each report to its own table, overwriting any existing one; return the stored tables.

    Reading a report's files in filename order preserves its row order.
    """

    def publish(name: str) -> DataFrame:
        return write_table(pack[name](), output, name)

    return dict(
        zip(pack, run_concurrently(spark, *(partial(publish, name) for name in pack)))
    )


def run_report_pack(
    books: Books, output: str, short: bool = False, by: Sequence[str] = ENTITY_YEAR_KEYS
) -> DataFrame:
    """Publish all sixteen reports and return their manifest.

    The manifest lists each report's ``row_count`` and ``entity_years`` (its number of distinct
    ``by`` groups).
    """
    spark = books.accounts.sparkSession
    pack = (short_reports if short else full_reports)(books, by)
    with publication(spark, output):
        manifest = _build_manifest(spark, publish_reports(spark, pack, output), by)
        return report(manifest, output, "manifest").orderBy("report_no")


def get_report_scopes(reports: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Return the ``report_name`` and grouping keys for every row of every report."""
    return union_all(
        df.select(F.lit(name).alias("report_name"), *by) for name, df in reports.items()
    )


def _materialize_condensed_lines(books: Books, by: Sequence[str]) -> DataFrame:
    return materialize(preaggregate_lines(books.transactions, by), "condensed-lines")


def _build_manifest(
    spark: SparkSession, reports: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    group_counts = get_report_scopes(reports, by).groupBy("report_name", *by).count()
    report_counts = group_counts.groupBy("report_name").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("entity_years")
    )
    return (
        spark.tvf.posexplode(F.lit(list(reports)))
        .toDF("index", "report_name")
        .join(report_counts, "report_name", "left")
        .select((F.col("index") + 1).alias("report_no"), *report_counts.columns)
        .fillna(0)
    )


def _make_short_report_builder(
    builder: Callable[[], DataFrame], drop_columns: Sequence[str], **renames: str
) -> Callable[[], DataFrame]:
    def build_short_report() -> DataFrame:
        full_report = builder()
        if missing_columns := {*drop_columns, *renames} - {*full_report.columns}:
            raise KeyError(f"The report has no column {sorted(missing_columns)}.")
        return full_report.drop(*drop_columns).withColumnsRenamed(renames)

    return build_short_report


def _build_short_scorecard(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    scorecard = annual_results(summary, by).select(
        *by,
        F.col("annual_revenue").alias("revenue"),
        F.col("annual_expenses").alias("expenses"),
        F.col("annual_profit").alias("profit"),
        F.col("net_profit_margin_pct").alias("margin_pct"),
        F.col("year_end_balance").alias("yr_end_balance"),
        F.col("year_status").alias("status"),
    )
    return scorecard.orderBy(*by) if by else scorecard
