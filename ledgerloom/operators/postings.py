"""Generates journal lines from the monthly measures that management submits."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import get_latest_records
from ledgerloom.functions.money import as_money, null_to_zero
from ledgerloom.functions.periods import month_name
from ledgerloom.sources.schemas import MEASURES


class Accrual(NamedTuple):
    """A measure derived by applying a fixed rate to the sum of its base measures."""

    name: str
    rate: Decimal
    base: tuple[str, ...]


# The standard accrual rates.
ACCRUALS = (
    Accrual("tax", Decimal("0.15"), ("sales", "services")),
    Accrual("receivables", Decimal("0.30"), ("sales",)),
    Accrual("payables", Decimal("0.40"), ("cogs",)),
)


def get_latest_submissions(measures: DataFrame) -> DataFrame:
    """Return the latest submission per entity and calendar month, adding ``year`` and ``month``."""
    monthly_measures = measures.withColumn("base_date", F.trunc("base_date", "month"))
    return get_latest_records(
        monthly_measures, ["entity_id", "base_date"], "submission_id"
    ).withColumns(
        {"year": F.year("base_date"), "month": month_name(F.month("base_date"))}
    )


def derive_accruals(
    measures: DataFrame, accruals: Sequence[Accrual] = ACCRUALS
) -> DataFrame:
    """Set null measures to 0 and add a column for each accrual, rounded to cents."""
    filled = measures.withColumns({name: null_to_zero(name) for name in MEASURES})
    return filled.withColumns(
        {
            accrual.name: as_money(sum(map(F.col, accrual.base)) * F.lit(accrual.rate))
            for accrual in accruals
        }
    )


def build_posting_schedule(
    rules: DataFrame, accruals: Sequence[Accrual] = ACCRUALS
) -> DataFrame:
    """Select the rules for known measures and accruals, and assign each its monthly ``line_no``.

    Each name has at most one rule, so the result is small enough to collect and broadcast.
    """
    rule_struct = F.struct(
        *dict.fromkeys(["day_offset", "measure_name", *rules.columns])
    )
    return (
        rules.filter(F.col("measure_name").isin(_get_measure_names(accruals)))
        .agg(F.sort_array(F.collect_list(rule_struct)).alias("rules"))
        .select(F.posexplode("rules").alias("index", "rule"))
        .select("rule.*", (F.col("index") + 1).alias("line_no"))
    )


def expand_postings(
    measures: DataFrame, rules: DataFrame, accruals: Sequence[Accrual] = ACCRUALS
) -> DataFrame:
    """Generate a single-sided journal line for each `derive_accruals` row and posting rule.

    The rule sets the account, side, day, description and voucher type. ``line_no`` numbers a
    month's lines by day. A line stays in its period even if its date falls in the next month.
    """
    measure_cols = _get_measure_names(accruals)
    id_cols = [name for name in measures.columns if name not in measure_cols]
    is_debit = F.col("txn_type") == "Debit"
    amount = F.col("amount")
    return (
        measures.unpivot(id_cols, measure_cols, "measure_name", "amount")
        .join(F.broadcast(build_posting_schedule(rules, accruals)), "measure_name")
        .select(
            *id_cols,
            "line_no",
            F.date_add("base_date", F.col("day_offset")).alias("txn_date"),
            "account_code",
            "txn_type",
            F.when(is_debit, amount).otherwise(0).alias("debit"),
            F.when(is_debit, 0).otherwise(amount).alias("credit"),
            "description",
            "voucher_type",
        )
    )


def _get_measure_names(accruals: Sequence[Accrual]) -> list[str]:
    return [*MEASURES, *(accrual.name for accrual in accruals)]
