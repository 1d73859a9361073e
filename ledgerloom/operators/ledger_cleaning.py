"""Standardizes stored journal lines where unambiguous and rejects the rest with a reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.periods import MONTHS
from ledgerloom.functions.text import strip
from ledgerloom.operators.audit import find_duplicate_postings
from ledgerloom.sources.scratch import materialize

STANDARDIZED_TEXT_COLUMNS = ("month", "txn_type", "account_code", "account_name")

# Accepted lowercase aliases, mapped to their canonical values.
_MONTH_ALIASES = {
    text.lower(): month for month in MONTHS for text in (month, month[:3])
}
_SIDE_ALIASES = {"debit": "Debit", "dr": "Debit", "credit": "Credit", "cr": "Credit"}


def sort_out_lines(
    lines: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into standardized valid lines and rejected lines with their original values.

    Valid lines have an ``outcome`` of ``repaired`` or ``clean``. Rejected lines have the first
    ``reason`` that applies: ``unknown_account``, ``bad_month``, ``bad_side``, or ``duplicate`` of
    an ``original_txn_id``. Deduplication runs after standardization, so it also catches duplicates
    that differ only in spelling.
    """
    chart = accounts.selectExpr(
        "account_code AS chart_code", "account_name AS chart_name"
    )
    canonical_values = F.struct(
        _to_canonical_value("month", _MONTH_ALIASES),
        _to_canonical_value("txn_type", _SIDE_ALIASES),
        F.col("chart_code").alias("account_code"),
        F.col("chart_name").alias("account_name"),
    )
    reject_reason = (
        F.when(F.col("standard.account_code").isNull(), "unknown_account")
        .when(F.col("standard.month").isNull(), "bad_month")
        .when(F.col("standard.txn_type").isNull(), "bad_side")
    )
    enriched = lines.join(chart, strip("account_code") == F.col("chart_code"), "left")
    enriched = enriched.select(*lines.columns, canonical_values.alias("standard"))

    is_unchanged = F.col("standard") == F.struct(*STANDARDIZED_TEXT_COLUMNS)
    standardized = enriched.filter(reject_reason.isNull()).select(
        *lines.drop(*STANDARDIZED_TEXT_COLUMNS).columns,
        "standard.*",
        F.when(is_unchanged, "clean").otherwise("repaired").alias("outcome"),
        F.struct(*lines.columns).alias("entered"),
    )
    duplicates = find_duplicate_postings(standardized, keep=["entered"]).select(
        "entered.*", "original_txn_id"
    )
    duplicates = materialize(
        duplicates.withColumn("reason", F.lit("duplicate")), "repeats"
    )
    invalid_lines = enriched.filter(reject_reason.isNotNull()).select(
        *lines.columns, reject_reason.alias("reason")
    )
    valid_lines = standardized.drop("entered").join(duplicates, "txn_id", "left_anti")
    return valid_lines, union_all([invalid_lines, duplicates])


def _to_canonical_value(name: str, aliases: Mapping[str, str]) -> Column:
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    return F.try_element_at(alias_map, F.lower(strip(name))).alias(name)
