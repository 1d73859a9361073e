"""Accounting periods.

A period is a ``year`` and a ``month`` name. It is independent of the line's date: a February line
may be dated 1 March, so a stored period is never recomputed from a date. Only exact English month
names are recognized; other labels (``MAY``, ``Jan``) have no month number.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column

# Month names used in the ledger, in calendar order.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Common grouping keys for reports and rollups.
ENTITY_KEYS = ("entity_id",)
ENTITY_YEAR_KEYS = ("entity_id", "year")
ENTITY_PERIOD_KEYS = ("entity_id", "year", "month")


def get_load_order_columns(summary: DataFrame, group_keys: Sequence[str]) -> list[str]:
    """Return the columns that sort a group's summaries in a deterministic load order.

    A ``summary_id`` is unique only within its entity, so ``entity_id`` is added as a tiebreaker
    when a group can span multiple entities.
    """
    spans_entities = "entity_id" in summary.columns and "entity_id" not in group_keys
    return ["summary_id", "entity_id"] if spans_entities else ["summary_id"]


def is_calendar_month(month: ColumnOrName = "month") -> Column:
    return as_column(month).isin(*MONTHS)


def month_number(month: ColumnOrName = "month") -> Column:
    """Return 1 to 12 for a month name, or null for any other label."""
    name_to_number = F.map_from_arrays(_month_names(), F.sequence(F.lit(1), F.lit(12)))
    return F.try_element_at(name_to_number, month)


def month_name(number: ColumnOrName) -> Column:
    return F.try_element_at(_month_names(), as_column(number).cast("int"))


def quarter_name(month: ColumnOrName = "month") -> Column:
    """Return ``Q1`` to ``Q4`` for a month name, or null for any other label."""
    return F.concat(F.lit("Q"), F.ceil(month_number(month) / 3).cast("string"))


def period_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return the period as a count of months, so that consecutive periods differ by 1."""
    return as_column(year).cast("bigint") * 12 + month_number(month) - 1


def period_index_of(date_col: ColumnOrName) -> Column:
    """Return the `period_index` of the calendar month containing a date or timestamp."""
    return F.year(date_col).cast("bigint") * 12 + F.month(date_col) - 1


def year_and_month(index: ColumnOrName) -> list[Column]:
    """Convert a `period_index` back to ``year`` and ``month`` columns."""
    return [
        F.floor(as_column(index) / 12).cast("int").alias("year"),
        month_name(F.pmod(index, F.lit(12)) + 1).alias("month"),
    ]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal comparable to entry times in any session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _month_names() -> Column:
    return F.lit(list(MONTHS))
