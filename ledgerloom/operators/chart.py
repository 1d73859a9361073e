"""Joins journal lines to the chart of accounts.

Codes are compared as exact strings. The joins have no broadcast hint: Spark broadcasts the chart
after checking its size, and falls back to a shuffle join if it is too large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BALANCE_SHEET_TYPES = ("Asset", "Liability", "Equity")
PROFIT_AND_LOSS_TYPES = ("Income", "Expense")


def classify_lines(
    lines: DataFrame, accounts: DataFrame, *account_types: str
) -> DataFrame:
    """Add ``account_type`` and ``category`` from the chart of accounts.

    Lines with unknown codes are dropped. If ``account_types`` are given, only those types are kept.
    """
    chart = accounts.select("account_code", "account_type", "category")
    if account_types:
        chart = chart.filter(F.col("account_type").isin(*account_types))
    return lines.join(chart, "account_code")


def flag_known_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``known_account``: whether the row's code is in the chart."""
    known_accounts = accounts.select("account_code", F.lit(True).alias("known_account"))
    return df.join(known_accounts, "account_code", "left").fillna(
        {"known_account": False}
    )


def check_account_refs(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the lines whose code is not in the chart, which reports would silently drop."""
    return lines.join(accounts, "account_code", "left_anti").select(*lines.columns)


def attach_account_names(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Set ``account_name`` from the chart. An unknown code fails the job."""
    account_names = accounts.select("account_code", "account_name")
    unknown_code_error = F.raise_error(
        F.format_string("Unknown account code '%s'", "account_code")
    )
    joined = lines.drop("account_name").join(account_names, "account_code", "left")
    return joined.withColumn(
        "account_name", F.coalesce("account_name", unknown_code_error)
    )


def repair_account_names(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Overwrite account names from the chart, so reports that match on names include every line.

    The old name is kept as ``entered_name``. ``name_status`` is ``same``, ``repaired`` or
    ``unknown_code``. For an unknown code, ``account_name`` is null.
    """
    status = (
        F.when(F.col("account_name").isNull(), "unknown_code")
        .when(F.col("account_name") == F.col("entered_name"), "same")
        .otherwise("repaired")
    )
    return (
        lines.withColumnRenamed("account_name", "entered_name")
        .join(accounts.select("account_code", "account_name"), "account_code", "left")
        .withColumn("name_status", status)
    )
