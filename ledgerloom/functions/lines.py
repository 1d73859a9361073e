"""Column expressions for reporting on journal lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.functions.money import null_to_zero, total
from ledgerloom.functions.periods import is_calendar_month

# The documented values of a line's txn_type and voucher_type.
SIDES = ("Debit", "Credit")
VOUCHER_TYPES = ("Sales", "Purchase", "Payment", "Receipt", "Journal")


def positive_or_null(amount: ColumnOrName) -> Column:
    """Return the amount if positive, otherwise null so that averages exclude the line."""
    return F.when(as_column(amount) > 0, as_column(amount))


def net_debit() -> Column:
    """Return debit minus credit, treating nulls as 0."""
    return null_to_zero("debit") - null_to_zero("credit")


def net_credit() -> Column:
    """Return credit minus debit, treating nulls as 0."""
    return null_to_zero("credit") - null_to_zero("debit")


def posted_value() -> Column:
    """Return the debit if positive, else the credit if positive, else null."""
    return F.coalesce(positive_or_null("debit"), positive_or_null("credit"))


def gross_value() -> Column:
    """Return the sum of the absolute debit and credit amounts, treating nulls as 0."""
    return F.abs(null_to_zero("debit")) + F.abs(null_to_zero("credit"))


def normalized_description() -> Column:
    """Return the trimmed, lowercased description, or an empty string if it is null."""
    return F.coalesce(F.lower(F.trim("description")), F.lit(""))


def rule_violations() -> dict[str, Column]:
    """Map each documented validation rule to its violation predicate. Null amounts count as 0."""
    debit = null_to_zero("debit")
    credit = null_to_zero("credit")
    side = F.col("txn_type")
    return {
        "month": ~is_calendar_month(),
        "txn_type": ~side.isin(*SIDES),
        "voucher_type": ~F.col("voucher_type").isin(*VOUCHER_TYPES),
        "wrong_side": ((side == "Debit") & (credit != 0))
        | ((side == "Credit") & (debit != 0)),
        "negative": (debit < 0) | (credit < 0),
        "no_amount": (debit == 0) & (credit == 0),
    }


def debit_credit_totals() -> list[Column]:
    """Return the ``total_debit`` and ``total_credit`` aggregates, treating nulls as 0."""
    return [total("debit").alias("total_debit"), total("credit").alias("total_credit")]


def month_status(net: ColumnOrName) -> Column:
    """Label a month ``Profitable`` or ``Loss``. Breaking even counts as profitable."""
    return F.when(as_column(net) >= 0, "Profitable").otherwise("Loss")
