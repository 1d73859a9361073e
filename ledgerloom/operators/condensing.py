"""Pre-aggregates the journal into one DataFrame that all standard reports can read instead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money

_GROUPING_COLUMNS = (
    "year",
    "month",
    "account_code",
    "account_name",
    "txn_type",
    "voucher_type",
)
_SIDES = ("debit", "credit")


def preaggregate_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate lines to the finest grain needed by reports grouped on ``by``.

    Positive amounts are summed separately, so a ``> 0`` filter means the same on a sum as on its
    lines. A side stays null if it is null on all lines in a group, and ``txn_date`` is the group's
    earliest date.
    """
    positive_flags = [
        (F.col(side) > 0).eqNullSafe(True).alias(f"has_{side}") for side in _SIDES
    ]
    return lines.groupBy(
        *dict.fromkeys([*by, *_GROUPING_COLUMNS]), *positive_flags
    ).agg(
        F.count("*").alias("condensed_lines"),
        F.min("txn_date").alias("txn_date"),
        *(sum_money(side).alias(side) for side in _SIDES),
        *(F.max(side).alias(f"largest_{side}") for side in _SIDES),
    )


def line_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts journal lines in raw or pre-aggregated input."""
    weight = F.col("condensed_lines") if _is_preaggregated(df) else F.lit(1)
    return F.sum(
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )


def max_line_amount(df: DataFrame, side: str) -> Column:
    """Return an aggregate for the largest single debit or credit in raw or pre-aggregated input."""
    return F.max(f"largest_{side}" if _is_preaggregated(df) else side)


def _is_preaggregated(df: DataFrame) -> bool:
    return "condensed_lines" in df.columns
