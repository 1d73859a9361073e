"""Finds journal lines whose amounts are high relative to their account's average.

Averages cover positive amounts, including the line being tested. A line must be strictly above
the factor times the unrounded average. If pre-aggregated lines are passed as ``condensed``, the
averages are computed from them, which saves a scan of the journal.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.lines import positive_or_null
from ledgerloom.functions.money import mean_of_cents, multiple_of_mean, to_cents
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS
from ledgerloom.operators.condensing import max_line_amount, line_count
from ledgerloom.operators.group_totals import GroupTotals

# Thresholds for anomalies and high debits, as multiples of the account's average.
ANOMALY_FACTOR = Decimal("2")
HIGH_DEBIT_FACTOR = Decimal("1.5")


def posting_anomalies(
    lines: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    factor: Decimal = ANOMALY_FACTOR,
    condensed: DataFrame | None = None,
) -> DataFrame:
    """Return lines with an unusually high amount for their account name and side, by date."""
    columns = [
        "txn_id",
        *by,
        "txn_date",
        "month",
        "account_name",
        "txn_type",
        "debit",
        "credit",
    ]
    baseline = lines if condensed is None else condensed
    with_stats = GroupTotals(
        baseline,
        [*by, "account_name", "txn_type"],
        _build_side_aggregates(baseline, "debit", factor)
        | _build_side_aggregates(baseline, "credit", factor),
        having=_has_high_amount("debit") | _has_high_amount("credit"),
    ).attach(lines.select(*columns))
    is_high_debit = _is_high_amount("debit")
    is_high_credit = _is_high_amount("credit")
    flag = F.when(is_high_debit, "HIGH DEBIT ANOMALY").otherwise("HIGH CREDIT ANOMALY")
    # A sort reads its input twice. Shuffling the few anomalies first avoids recomputing them.
    return (
        with_stats.filter(is_high_debit | is_high_credit)
        .select(
            *columns,
            _average_amount("debit"),
            _average_amount("credit"),
            flag.alias("anomaly_flag"),
        )
        .repartition("txn_id")
        .orderBy(*by, "txn_date", "txn_id")
    )


def high_debits(
    lines: DataFrame,
    by: Sequence[str] = ENTITY_YEAR_KEYS,
    factor: Decimal = HIGH_DEBIT_FACTOR,
    limit: int = 10,
    condensed: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``limit`` debits that are high for their account name, per ``by`` group.

    Spark also applies limits of up to 1,000 before the shuffle, so large groups shuffle few rows.
    """
    sort_order = [F.desc("debit"), "txn_id"]
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    return (
        _find_debits_above_average(
            lines, lines if condensed is None else condensed, by, by, factor
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .drop("place")
        .orderBy(*by, *sort_order)
        .withColumn("flag", F.lit("HIGH DEBIT"))
    )


def find_global_high_debits(
    lines: DataFrame, factor: Decimal = HIGH_DEBIT_FACTOR
) -> DataFrame:
    """Return debits that are high for their account name over all entities and years, unordered."""
    outliers = _find_debits_above_average(
        lines, lines, by=(), keep=["entity_id"], factor=factor
    )
    return outliers.withColumn("flag", F.lit("HIGH DEBIT ANOMALY"))


def _find_debits_above_average(
    lines: DataFrame,
    baseline: DataFrame,
    by: Sequence[str],
    keep: Sequence[str],
    factor: Decimal,
) -> DataFrame:
    columns = ["txn_id", *keep, "txn_date", "month", "account_name", "debit"]
    with_stats = GroupTotals(
        baseline.filter("debit > 0"),
        [*by, "account_name"],
        _build_side_aggregates(baseline, "debit", factor),
        having=_has_high_amount("debit"),
    ).attach(lines.filter("debit > 0").select(*columns))
    return with_stats.filter(_is_high_amount("debit")).select(
        *columns, _average_amount("debit")
    )


def _build_side_aggregates(
    df: DataFrame, side: str, factor: Decimal
) -> dict[str, Column]:
    cents = F.sum(to_cents(positive_or_null(side)))
    count = line_count(df, F.col(side) > 0)
    return {
        f"{side}_cents": cents,
        f"{side}_count": count,
        f"{side}_limit": multiple_of_mean(factor, cents, count),
        f"{side}_largest": max_line_amount(df, side),
    }


def _has_high_amount(side: str) -> Column:
    return to_cents(f"{side}_largest") > F.col(f"{side}_limit")


def _is_high_amount(side: str) -> Column:
    return to_cents(side) > F.col(f"{side}_limit")


def _average_amount(side: str) -> Column:
    return mean_of_cents(f"{side}_cents", f"{side}_count").alias(f"avg_{side}")
