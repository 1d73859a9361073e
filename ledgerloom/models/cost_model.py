"""Splits each entity's costs into fixed and variable components using least squares."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import null_to_zero, to_cents
from ledgerloom.operators.postings import get_latest_submissions
from ledgerloom.sources.schemas import MEASURES

REVENUE_MEASURES = ("sales", "services")
COST_MEASURES = tuple(name for name in MEASURES if name not in REVENUE_MEASURES)

# Multi-precision multiplication splits large integers into three limbs of 13 digits.
_LIMB_BASE = Decimal(10**13)


def fit_cost_model(measures: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a linear regression of monthly cost on revenue for each entity whose revenue varies.

    ``break_even_revenue`` is null unless the fixed cost is positive and the variable rate is below
    1. Sums of squares are exact, in cents, so that rounding errors cannot affect these conditions.
    """

    def total_cents(columns: tuple[str, ...]) -> Column:
        return sum(to_cents(null_to_zero(name)) for name in columns).cast(
            "decimal(19,0)"
        )

    def co_moment(left: str, right: str) -> Column:
        return F.count("*") * F.sum(F.col(left) * F.col(right)) - F.sum(left) * F.sum(
            right
        )

    stats = (
        get_latest_submissions(measures)
        .select(
            "entity_id",
            total_cents(REVENUE_MEASURES).alias("x"),
            total_cents(COST_MEASURES).alias("y"),
        )
        .groupBy("entity_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.sum("x").alias("x_sum"),
            F.sum("y").alias("y_sum"),
            co_moment("x", "x").alias("xx"),
            co_moment("x", "y").alias("xy"),
            co_moment("y", "y").alias("yy"),
        )
        .filter((F.col("months") >= min_months) & (F.col("xx") > 0))
    )
    xx, xy, yy = (F.col(name).cast("double") for name in ("xx", "xy", "yy"))
    variable_rate = xy / xx
    stats = _with_cross_difference(stats, "intercept", ("y_sum", "xx"), ("x_sum", "xy"))
    fixed_cost = F.col("intercept") / xx / F.col("months") / 100
    contribution_margin = (F.col("xx") - F.col("xy")) / xx
    has_break_even = (fixed_cost > 0) & (contribution_margin > 0)
    return stats.select(
        "entity_id",
        "months",
        fixed_cost.alias("fixed_cost"),
        variable_rate.alias("variable_rate"),
        F.when(yy > 0, F.least(variable_rate * xy / yy, F.lit(1.0))).alias("r_squared"),
        F.when(has_break_even, fixed_cost / contribution_margin).alias(
            "break_even_revenue"
        ),
    )


def _with_cross_difference(
    df: DataFrame, name: str, left: tuple[str, str], right: tuple[str, str]
) -> DataFrame:
    """Add the difference of two integer products as a double column whose sign is exact.

    The products can exceed the maximum decimal precision, so the second factor of each is split
    into limbs. All cancellation then happens before any rounding.
    """

    def split_limb(value: Column) -> tuple[Column, Column]:
        low = value % F.lit(_LIMB_BASE)
        return ((value - low) / F.lit(_LIMB_BASE)).cast("decimal(38,0)"), low

    factors = {"_plus": F.col(left[1]), "_minus": F.col(right[1])}
    digit_columns = []
    df = df.withColumns({**factors, "_carry": F.lit(0)})
    for limb_index in range(3):
        (left_high, left_low), (right_high, right_low) = (
            split_limb(F.col(col)) for col in factors
        )
        difference = F.col(left[0]) * left_low - F.col(right[0]) * right_low
        carry, digit = split_limb(difference + F.col("_carry"))
        digit_columns.append(f"_digit_{limb_index}")
        df = df.withColumns(
            {
                "_plus": left_high,
                "_minus": right_high,
                "_carry": carry,
                digit_columns[-1]: digit,
            }
        )
    value = F.col("_carry").cast("double")
    for digit in reversed(digit_columns):
        value = value * float(_LIMB_BASE) + F.col(digit).cast("double")
    return df.withColumn(name, value)
