"""Scores journal lines for review, based on how often auditors found errors in similar lines.

The features are a few boolean risk indicators. Regardless of how many lines were reviewed, the
training set aggregates to one weighted row per combination of indicators and label, and the
logistic regression iterates over those rows instead of the ledger.
"""

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.frames import get_latest_records
from ledgerloom.functions.lines import (
    rule_violations,
    gross_value,
    normalized_description,
)
from ledgerloom.functions.money import to_cents
from ledgerloom.operators.audit import find_duplicate_postings
from ledgerloom.operators.chart import flag_known_accounts
from ledgerloom.operators.group_totals import GroupTotals
from ledgerloom.sources.scratch import materialize

RISK_INDICATORS = (
    "large",
    "outsized",
    "doubled",
    "rounded",
    "undescribed",
    "ill_formed",
    "late",
    "at_night",
)

LATE_AFTER_DAYS = 14
OFFICE_HOURS = (6, 21)

# Thresholds for "large" and "outsized", as multiples of the account's geometric mean.
LARGE_FACTOR = 4.0
OUTSIZED_FACTOR = 6.0


def score_posting_risk(
    lines: DataFrame, reviews: DataFrame, accounts: DataFrame, from_year: int
) -> DataFrame:
    """Train on reviewed lines from earlier years and score every line from ``from_year`` on.

    ``label`` is the line's latest review outcome, if any, and does not affect its ``risk_score``.
    Unlabelled earlier lines contribute to their account's mean magnitude and can be the originals
    of duplicate postings, but are not used as training examples.
    """
    closed_reviews = reviews.filter(F.col("is_error").isNotNull())
    latest_reviews = get_latest_records(
        closed_reviews, ["txn_id"], "reviewed_at", "review_id"
    )
    labels = latest_reviews.select("txn_id", F.col("is_error").alias("label"))
    duplicates = find_duplicate_postings(lines).select(
        "txn_id", F.lit(True).alias("doubled")
    )
    flags = materialize(labels.join(duplicates, "txn_id", "full"), "marked-lines")
    features = _compute_line_indicators(lines, accounts)
    baselines = GroupTotals(
        features, ["entity_id", "account_code"], {"usual": F.avg("magnitude")}
    )

    def with_size_indicators(df: DataFrame) -> DataFrame:
        log_ratio = F.col("magnitude") - F.col("usual")
        return (
            baselines.attach(df)
            .withColumn("large", log_ratio > _log_magnitude(F.lit(LARGE_FACTOR)))
            .withColumn("outsized", log_ratio > _log_magnitude(F.lit(OUTSIZED_FACTOR)))
            .fillna(False, RISK_INDICATORS)
        )

    is_history = F.col("year") < from_year
    risk_score = _fit_risk_model(
        with_size_indicators(
            features.filter(is_history).join(flags.dropna(subset="label"), "txn_id")
        )
    )
    return with_size_indicators(
        features.filter(~is_history).join(flags, "txn_id", "left")
    ).select("txn_id", "entity_id", "label", risk_score.alias("risk_score"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the exact area under the ROC curve on the labelled lines."""
    score_counts = scored.groupBy("risk_score").agg(
        F.count_if("label").alias("errors"), F.count_if(~F.col("label")).alias("sound")
    )
    # The window is unpartitioned, but has at most one row per combination of indicators.
    negatives_below = (
        F.sum("sound").over(Window.orderBy("risk_score")) - F.col("sound") / 2
    )
    positives = F.sum("errors")
    negatives = F.sum("sound")
    auc = F.try_divide(
        F.sum(F.col("errors") * F.col("outranked")),
        positives.cast("double") * negatives,
    )
    return score_counts.withColumn("outranked", negatives_below).agg(
        (positives + negatives).alias("lines_compared"), auc.alias("area_under_roc")
    )


def _compute_line_indicators(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute ``magnitude`` and the `RISK_INDICATORS` that do not depend on other lines."""
    return flag_known_accounts(lines, accounts).select(
        "txn_id",
        "entity_id",
        "year",
        "account_code",
        _log_magnitude(gross_value() + 1).alias("magnitude"),
        (to_cents(gross_value()) % 10_000 == 0).alias("rounded"),
        (normalized_description() == "").alias("undescribed"),
        reduce(or_, rule_violations().values(), ~F.col("known_account")).alias(
            "ill_formed"
        ),
        (F.datediff("posted_at", "txn_date") > LATE_AFTER_DAYS).alias("late"),
        (~F.hour("posted_at").between(*OFFICE_HOURS)).alias("at_night"),
    )


def _log_magnitude(value: Column) -> Column:
    """Return the logarithm in integer thousandths, so that sums do not depend on row order."""
    return F.floor(F.log(value) * 1000)


def _fit_risk_model(labelled: DataFrame) -> Column:
    """Fit the model and return the error probability as an expression over `RISK_INDICATORS`."""
    observed = materialize(
        labelled.groupBy(*RISK_INDICATORS, "label").count(), "sign-patterns"
    )
    # A few hundred rows at most. Summing them in a fixed order makes the fit deterministic.
    patterns = observed.union(_build_pseudo_observations(labelled)).repartition(1)
    patterns = patterns.sortWithinPartitions(*patterns.columns)
    training = patterns.select(
        array_to_vector(F.array(*RISK_INDICATORS).cast("array<double>")).alias(
            "features"
        ),
        F.col("label").cast("double"),
        "count",
    )
    model = LogisticRegression(weightCol="count", tol=1e-4).fit(training)
    coefs = zip(RISK_INDICATORS, model.coefficients.toArray().tolist())
    log_odds = sum(
        (F.col(name).cast("int") * coef for name, coef in coefs), model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_pseudo_observations(labelled: DataFrame) -> DataFrame:
    """Build pseudo-observations that keep the fit defined when labels are scarce or single-class.

    They encode a prior error rate of 50% for lines with one indicator and 20% for lines with none.
    """

    def build_row(indicator: str | None, is_error: bool, count: int) -> Column:
        return F.struct(
            *(F.lit(name == indicator) for name in RISK_INDICATORS),
            F.lit(is_error),
            F.lit(count),
        )

    prior_rows = [
        build_row(indicator, is_error, 1)
        for indicator in RISK_INDICATORS
        for is_error in (True, False)
    ]
    prior_rows += [build_row(None, True, 1), build_row(None, False, 4)]
    return labelled.sparkSession.tvf.inline(F.array(*prior_rows))
