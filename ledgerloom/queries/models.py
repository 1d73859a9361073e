"""Models trained on the years before ``year``. Holdout metrics are stored and logged."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import (
    account_suggestion,
    cost_model,
    expense_clusters,
    posting_risk,
    sales_forecast,
    unusual_months,
)
from ledgerloom.plans.running import report
from ledgerloom.sources.scratch import scratch_path
from ledgerloom.sources.tables import read_table, read_tables, write_table

HOLDOUT_YEAR = 2024


def forecast_sales(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each entity's sales forecast for ``year`` alongside its submitted actuals."""
    forecasts = sales_forecast.forecast_sales(
        read_table(spark, data_dir, "monthly_measures"), year
    )
    return _materialize_and_evaluate(forecasts, sales_forecast.forecast_error).drop(
        "history_mean"
    )


def suggest_account_codes(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Suggest account codes for recent journal lines and lines with unknown codes."""
    lines, accounts = read_tables(spark, data_dir, "journal_lines", "accounts")
    suggestions = account_suggestion.suggest_account_codes(lines, accounts, year)
    return _materialize_and_evaluate(
        suggestions, account_suggestion.suggestion_accuracy
    ).drop("known_account")


def score_posting_risk(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the probability that each recent journal line fails an audit review."""
    tables = read_tables(spark, data_dir, "journal_lines", "audit_reviews", "accounts")
    return _materialize_and_evaluate(
        posting_risk.score_posting_risk(*tables, year), posting_risk.ranking_quality
    )


def cluster_expense_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into six peer groups by expense profile."""
    return expense_clusters.cluster_expense_profiles(
        read_table(spark, data_dir, "journal_lines")
    )


def fit_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's fixed cost, variable cost rate and break-even revenue."""
    return cost_model.fit_cost_model(read_table(spark, data_dir, "monthly_measures"))


def unusual_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain each month's deviation from the entity's baseline posting mix."""
    tables = read_tables(spark, data_dir, "journal_lines", "accounts", "entities")
    return unusual_months.score_unusual_months(*tables)


def _materialize_and_evaluate(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output_dir = scratch_path(predictions.sparkSession, "model")
    materialized_df = write_table(predictions, output_dir, "predictions")
    report(evaluate(materialized_df), output_dir, evaluate.__name__)
    return materialized_df
