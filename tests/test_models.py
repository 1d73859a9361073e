"""Model tests: holdout performance, data leakage, determinism and degenerate input."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.periods import MONTHS
from ledgerloom.models.account_suggestion import (
    suggest_account_codes,
    suggestion_accuracy,
)
from ledgerloom.models.cost_model import fit_cost_model
from ledgerloom.models.expense_clusters import cluster_expense_profiles
from ledgerloom.models.posting_risk import ranking_quality, score_posting_risk
from ledgerloom.models.sales_forecast import forecast_error, forecast_sales
from ledgerloom.models.unusual_months import score_unusual_months
from ledgerloom.sources.tables import read_table
from tests.support import CHART, collect_rows, table, collect_values


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return lambda name: read_table(spark, f"{sample_data}/sf0.01", name)


def area_under_roc(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_forecast_beats_mean_baseline_without_data_leakage(sample):
    measures_df = sample("monthly_measures")
    forecasts_df = forecast_sales(measures_df, 2024)
    metrics = forecast_error(forecasts_df).first()
    assert metrics.months_compared > 500 and metrics.error_ratio < 0.6
    no_holdout_df = forecast_sales(
        measures_df.filter(F.year("base_date") < 2024).repartition(7), 2024
    )
    columns = ["entity_id", "month_no", "forecast_sales"]
    assert collect_rows(no_holdout_df, *columns, order=columns) == collect_rows(
        forecasts_df, *columns, order=columns
    )


def test_forecast_requires_twelve_months_and_is_non_negative(spark):
    sales_by_entity = {1: [100] * 12, 2: [0] * 12, 3: [-5] * 12, 4: [100] * 11 + [None]}
    measures = [
        dict(entity_id=entity_id, base_date=date(2023, month, 1), sales=sales)
        for entity_id, history in sales_by_entity.items()
        for month, sales in enumerate(history, 1)
    ]
    forecasts_df = forecast_sales(table(spark, "monthly_measures", measures), 2024)
    actual = collect_rows(
        forecasts_df, "entity_id", "actual_sales", "forecast_sales", order=["entity_id"]
    )
    assert actual == [(1, None, 100)] * 12 + [(2, None, 0)] * 12 + [(3, None, 0)] * 12


def test_suggestions_meet_accuracy_threshold_on_holdout_year(sample):
    suggestions_df = suggest_account_codes(
        sample("journal_lines"), sample("accounts"), 2024
    )
    metrics = suggestion_accuracy(suggestions_df).first()
    assert metrics.lines_compared > 10_000 and metrics.accuracy > 0.82


def test_suggestions_ignore_case_and_posted_account(spark):
    train_rows = [
        dict(description="pay run", account_code="5002"),
        dict(description="stock used"),
    ] * 5
    test_rows = [
        dict(description="PAY RUN", year=2024),
        dict(description="pay run", account_code="9999", account_name="Freight"),
        dict(description=None, debit=None, year=2024),
    ]
    accounts_df = table(spark, "accounts", CHART)
    columns = "suggested_code", "confidence"
    suggestions_df = suggest_account_codes(
        table(spark, "journal_lines", train_rows + test_rows), accounts_df, 2024
    )
    uppercase, unknown_account, null_description = collect_rows(
        suggestions_df, *columns, order=["txn_id"]
    )
    assert (
        uppercase == unknown_account
        and uppercase[0] == "5002"
        and 0.5 < uppercase[1] <= 1
    )
    assert null_description[0] in ("5001", "5002")
    untrained_df = suggest_account_codes(
        table(spark, "journal_lines", test_rows), accounts_df, 2024
    )
    assert collect_rows(untrained_df, *columns) == [(None, None)] * 3
    single_example_df = table(spark, "journal_lines", train_rows[:1] + test_rows)
    single_class_df = suggest_account_codes(single_example_df, accounts_df, 2024)
    assert collect_rows(single_class_df, *columns) == [("5002", 1)] * 3


def test_risk_scores_rank_holdout_errors_without_label_leakage(sample):
    lines_df, reviews_df, accounts_df = map(
        sample, ["journal_lines", "audit_reviews", "accounts"]
    )
    scores_df = score_posting_risk(lines_df, reviews_df, accounts_df, 2024)
    rows = scores_df.collect()
    positives, negatives = (
        [r.risk_score for r in rows if r.label is label] for label in (True, False)
    )
    auc = area_under_roc(positives, negatives)
    assert len(positives) + len(negatives) > 500 and auc > 0.7
    assert ranking_quality(scores_df).first().area_under_roc == pytest.approx(auc)

    train_reviews_df = reviews_df.join(
        lines_df.filter("year < 2024"), "txn_id", "left_semi"
    )
    no_holdout_df = score_posting_risk(
        lines_df.repartition(7), train_reviews_df, accounts_df, 2024
    )
    assert dict(collect_rows(no_holdout_df, "txn_id", "risk_score")) == {
        r.txn_id: r.risk_score for r in rows
    }


def test_risk_scoring_handles_no_training_labels_and_uses_latest_verdict(spark):
    lines = [dict(year=2024, debit=5), dict(year=2024, debit=6, description=None)]
    verdicts = [(3, False), (3, True), (2, False), (4, None)]
    reviews = [
        dict(txn_id=1, reviewed_at=datetime(2024, 1, d), is_error=v)
        for d, v in verdicts
    ]
    scores_df = score_posting_risk(
        table(spark, "journal_lines", lines),
        table(spark, "audit_reviews", reviews),
        table(spark, "accounts", CHART),
        2024,
    )
    baseline, null_description = scores_df.orderBy("txn_id").collect()
    assert (baseline.label, null_description.label) == (True, None)
    assert 0 < baseline.risk_score < null_description.risk_score < 1


def test_clusters_explain_most_variance_and_are_deterministic(sample):
    lines_df = sample("journal_lines")
    rows = collect_rows(cluster_expense_profiles(lines_df), order=["entity_id"])
    cluster_ids = np.array(rows)[:, 1]
    profiles = np.array(rows)[:, 2:]
    groups = [profiles[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)]
    within_cluster_variance = sum(
        group.var(axis=0).sum() * len(group) for group in groups
    ) / len(profiles)
    assert set(cluster_ids) <= set(range(6)) and np.allclose(profiles.sum(axis=1), 1)
    assert within_cluster_variance < 0.45 * profiles.var(axis=0).sum()
    assert (
        collect_rows(
            cluster_expense_profiles(lines_df.repartition(7)), order=["entity_id"]
        )
        == rows
    )


def test_identical_profiles_share_cluster_with_few_entities(spark):
    lines = [
        dict(entity_id=1, debit=5),
        dict(entity_id=2, debit=500),
        dict(entity_id=3, debit=-1),
    ]
    clusters_df = cluster_expense_profiles(table(spark, "journal_lines", lines))
    assert collect_rows(clusters_df, "cluster_id", "cogs_share") == [(0, 1), (0, 1)]


def test_cost_model_is_exact_at_break_even_boundaries(spark):
    revenues = ["100.10", "200.30", "700.70"]
    costs_by_entity = {
        1: ["80.05", "130.15", "380.35"],
        2: ["30.03", "60.09", "210.21"],
        3: ["100.40", "200.60", "701.00"],
        4: ["0.10"] * 3,
        5: ["1", "2"],
    }
    measures = [
        dict(
            entity_id=entity_id, base_date=date(2023, month, 1), sales=sales, rent=cost
        )
        for entity_id, costs in costs_by_entity.items()
        for month, (sales, cost) in enumerate(zip(revenues, costs), 1)
    ]
    measures += [
        dict(
            entity_id=6,
            base_date=date(2023, n, 1),
            sales=n * 10**13,
            rent=(10 * n + 9) * 10**11,
        )
        for n in (1, 2, 3)
    ]
    result_df = fit_cost_model(table(spark, "monthly_measures", measures))
    rounded_df = result_df.select(
        "entity_id", *(F.round(name, 2) for name in result_df.columns[2:])
    )
    assert sorted(rounded_df.collect()) == [
        (1, 30, 0.5, 1, 60),
        (2, 0, 0.3, 1, None),
        (3, 0.3, 1, 1, None),
        (4, 0.1, 0, None, 0.1),
        (6, 9e11, 0.1, 1, 1e12),
    ]


def test_cost_model_recovers_zero_and_one_cent_fixed_costs_across_magnitudes(spark):
    rng = random.Random(3)
    cases = list(product(range(3, 15), (-1, 0, 1)))
    measures = []
    for entity_id, (digits, cents) in enumerate(cases):
        for month in range(1, 13):
            sales = Decimal(rng.randrange(10**digits, 10 ** (digits + 1))) / 10
            rent = sales * Decimal("0.3") + Decimal(cents) / 100
            base_date = date(2023, month, 1)
            measures.append(
                dict(entity_id=entity_id, base_date=base_date, sales=sales, rent=rent)
            )
    rows = sorted(fit_cost_model(table(spark, "monthly_measures", measures)).collect())
    assert [row.fixed_cost for row in rows] == pytest.approx(
        [c / 100 for _, c in cases], 1e-9, 0
    )
    assert [row.break_even_revenue is None for row in rows] == [
        cents <= 0 for _, cents in cases
    ]


def test_unusual_months_flags_account_mix_change_but_not_uniform_increase(spark):
    rng = random.Random(2)
    lines = [
        dict(
            entity_id=entity_id,
            month=month,
            account_code=code,
            debit=int(base_amount * rng.uniform(0.9, 1.1))
            * (10 if month == "December" else 1),
        )
        for entity_id, wages in [(1, 300), (2, 900), (3, 600)]
        for month in MONTHS
        for code, base_amount in [("4001", 1000), ("5001", 600), ("5002", wages)] * 5
    ]
    lines += [dict(entity_id=2, month="June", account_code="9999", debit=1500)] * 5
    lines += [dict(entity_id=1, month="MAY", account_code="5810", debit=9000)]
    scores_df = score_unusual_months(
        table(spark, "journal_lines", lines),
        table(spark, "accounts", CHART),
        table(spark, "entities", [dict(industry="Retail")] * 2),
    )
    assert len(collect_values(scores_df, "score")) == 36
    flagged_rows = collect_rows(
        scores_df.filter("unusual"), "entity_id", "month", "category"
    )
    assert flagged_rows == [(2, "June", "Not in the chart")]


def test_months_with_injected_posting_errors_score_higher(sample):
    is_injected = (
        (F.col("year") == 2023)
        & (F.col("month") == "June")
        & (F.col("entity_id") <= 40)
    )
    wrong_code = F.when(is_injected & F.col("account_code").startswith("4"), "3110")
    account_code = wrong_code.otherwise(F.col("account_code"))
    lines_df = sample("journal_lines").withColumn("account_code", account_code)
    scores_df = score_unusual_months(lines_df, sample("accounts"), sample("entities"))
    rows = collect_rows(scores_df, is_injected, "score", "unusual")
    positives, negatives = (
        [score for injected, score, _ in rows if injected is label]
        for label in (True, False)
    )
    assert area_under_roc(positives, negatives) > 0.8
    assert np.mean([unusual for injected, _, unusual in rows if not injected]) < 0.05
