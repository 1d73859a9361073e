"""Exact money arithmetic.

Amounts are ``decimal(18,2)`` and are never converted to floating point, so results do not depend
on partitioning. Values that need rounding are rounded once, half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
ONE_CENT = Decimal("0.01")

_LARGEST_WHOLE_QUOTIENT = 9e18


def as_money(amount: ColumnOrName) -> Column:
    """Cast the amount to `MONEY`, rounding to cents."""
    return as_column(amount).cast(MONEY)


def as_money_or_null(amount: ColumnOrName) -> Column:
    """Like `as_money`, but return null instead of raising on overflow."""
    return as_column(amount).try_cast(MONEY)


def null_to_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return as_money(as_column(cents) * F.lit(ONE_CENT))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null values.

    Amounts are summed as integer cents. A 64-bit integer holds every total that fits a money
    column, and is much cheaper to update and shuffle than Spark's default widened decimal.
    """
    return from_cents(F.sum(to_cents(amount)))


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, treating nulls as 0."""
    return null_to_zero(sum_money(amount))


def totals(*col_names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact quotient rounded to ``places``, or null if it is undefined or overflows.

    Decimal division first rounds at its own scale, so 12.3449999 can be double-rounded to 12.35.
    Truncating the quotient to ``places + 1`` decimal places before rounding avoids this.
    """
    scaled = as_column(numerator) * 10 ** (places + 1)
    divisor = as_column(denominator)
    truncated = F.call_function("div", scaled, divisor) * F.lit(
        Decimal(1).scaleb(-places - 1)
    )
    is_in_range = F.abs(scaled) < F.abs(divisor) * _LARGEST_WHOLE_QUOTIENT
    return F.when(is_in_range, truncated.cast(DecimalType(18, places)))


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0 or null."""
    return ratio(as_column(part) * 100, whole, places)


def mean_of_cents(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean as `MONEY`, given a total in cents and the number of amounts."""
    return ratio(cents, as_column(count) * 100)


def mean(amount: ColumnOrName) -> Column:
    """Return the mean of the non-null amounts in a group, rounded to cents."""
    return mean_of_cents(F.sum(to_cents(amount)), F.count(amount))


def multiple_of_mean(
    factor: Decimal | float, cents: ColumnOrName, count: ColumnOrName
) -> Column:
    """Return ``factor`` times the mean, truncated to integer cents, or null if ``count`` is 0.

    A positive amount exceeds this threshold exactly when it exceeds the untruncated value.
    """
    scaled = as_column(cents) * F.lit(Decimal(str(factor)))
    return F.call_function(
        "div", scaled.cast("bigint"), F.nullif(as_column(count), F.lit(0))
    )


def is_within_tolerance(
    difference: ColumnOrName, tolerance: Decimal = ONE_CENT
) -> Column:
    """Check whether the absolute difference is within the rounding tolerance."""
    return F.abs(difference) <= F.lit(tolerance)
