"""Audit tests for individual journal lines."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bitmaps import get_bitmap_count, bloom_semi_join
from ledgerloom.functions.lines import (
    gross_value,
    net_debit,
    posted_value,
    normalized_description,
)
from ledgerloom.functions.money import (
    as_money,
    from_cents,
    null_to_zero,
    to_cents,
    total,
)
from ledgerloom.functions.periods import (
    ENTITY_PERIOD_KEYS,
    is_calendar_month,
    period_index,
    period_index_of,
)
from ledgerloom.operators.group_totals import find_duplicate_keys, with_group_totals
from ledgerloom.operators.windows import row_number, running_sum, with_ordered_windows
from ledgerloom.sources.scratch import materialize, materialize_and_measure

SAMPLING_INTERVAL = Decimal("250000")

# Counting fingerprints takes about 200 bytes of task memory per line.
COUNTED_LINES_PER_TASK = 500_000

# Ranking and matching take about 500 bytes of task memory per line.
MATCHED_LINES_PER_TASK = 500_000

# Probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def find_duplicate_postings(
    lines: DataFrame,
    keep: Sequence[str] = (),
    lines_per_task: int = COUNTED_LINES_PER_TASK,
) -> DataFrame:
    """Return duplicate lines, treating the line with the lowest id as the original.

    Lines are compared on entity, date, account, side, voucher type, amounts and the full
    description, ignoring its case and surrounding spaces. ``copies`` includes the original, and
    the ``keep`` columns are appended. ``lines_per_task`` roughly caps the fingerprints counted per
    task and does not affect the result.
    """
    keys = ["entity_id", "txn_date", "account_code", "txn_type", "voucher_type"]
    amounts = {side: null_to_zero(side) for side in ("debit", "credit")}
    postings = lines.select(
        "txn_id", *keys, "description", *amounts, *keep
    ).withColumns(amounts)
    # A hash of the short fields rules out most lines, so only the rest are compared in full.
    hashed = postings.withColumn("fingerprint", F.xxhash64(*keys, *amounts))
    duplicate_hashes, (hash_count,) = materialize_and_measure(
        find_duplicate_keys(hashed, "fingerprint", lines_per_task),
        "fingerprints",
        [F.count("*")],
    )
    # In a large ledger, a single bitmap would yield more false positives than true duplicates.
    num_bitmaps = max(2, get_bitmap_count(hash_count))
    candidates = bloom_semi_join(
        hashed, duplicate_hashes, ["fingerprint"], num_bitmaps
    ).drop("fingerprint")
    candidates = materialize(
        candidates.withColumn("description", normalized_description()), "suspects"
    )
    aggs = {"original_txn_id": F.min("txn_id"), "copies": F.count("*")}
    return (
        with_group_totals(
            candidates, [*keys, *amounts, "description"], aggs, F.col("copies") > 1
        )
        .filter(F.col("txn_id") != F.col("original_txn_id"))
        .select(
            "txn_id", "original_txn_id", "entity_id", "copies", "debit", "credit", *keep
        )
    )


def match_offsetting_lines(
    lines: DataFrame, lines_per_task: int = MATCHED_LINES_PER_TASK
) -> DataFrame:
    """Match debits one-to-one with equal credits on the same account, in FIFO order.

    Each side is ranked and equal ranks are paired, so the work is linear however many lines share
    an amount. ``lines_per_task`` roughly caps the task size and does not affect the result.
    """
    match_keys = ["amount", "entity_id", "account_code"]
    movements = lines.filter(null_to_zero("debit") != null_to_zero("credit")).select(
        "entity_id",
        "account_code",
        as_money(F.abs(net_debit())).alias("amount"),
        (net_debit() > 0).alias("is_debit"),
        "txn_date",
        "txn_id",
    )
    fifo_order = ["txn_date", "txn_id"]
    counts = {
        "lines": row_number(fifo_order),
        "debits": running_sum(F.col("is_debit").cast("int"), fifo_order),
    }
    rank = F.when(F.col("is_debit"), F.col("debits")).otherwise(
        F.col("lines") - F.col("debits")
    )
    ranked = with_ordered_windows(
        movements, match_keys, counts, rows_per_task=lines_per_task
    )
    ranked = ranked.withColumn("turn", rank)

    def get_side_value(is_debit: bool, name: str) -> Column:
        return F.max(F.when(F.col("is_debit") == is_debit, F.col(name)))

    id_columns = ["debit_txn_id", "credit_txn_id"]
    return (
        ranked.groupBy(*match_keys, "turn")
        .agg(
            get_side_value(True, "txn_id").alias("debit_txn_id"),
            get_side_value(False, "txn_id").alias("credit_txn_id"),
            F.datediff(
                get_side_value(False, "txn_date"), get_side_value(True, "txn_date")
            ).alias("days_apart"),
        )
        .dropna(subset=id_columns)
        .select(*id_columns, "entity_id", "account_code", "amount", "days_apart")
    )


def audit_period_cutoff(lines: DataFrame) -> DataFrame:
    """Count and total, per period, the lines dated outside it or entered after it ended."""
    is_before = F.col("dated") < F.col("period")
    is_after = F.col("dated") > F.col("period")
    is_late = F.col("entered") > F.col("period")
    with_periods = lines.filter(is_calendar_month()).withColumns(
        {
            "period": period_index(),
            "dated": period_index_of("txn_date"),
            "entered": period_index_of("posted_at"),
        }
    )
    return with_periods.groupBy(*ENTITY_PERIOD_KEYS).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_before).alias("dated_before"),
        F.count_if(is_after).alias("dated_after"),
        F.count_if(is_late).alias("entered_after"),
        total(F.when(is_before | is_after, gross_value())).alias("misdated_value"),
        total(F.when(is_late, gross_value())).alias("late_value"),
        F.max(F.datediff("posted_at", "txn_date")).alias("max_entry_lag_days"),
    )


def audit_first_digits(lines: DataFrame) -> DataFrame:
    """Test each entity's leading digits against Benford's law to detect fabricated amounts."""
    first_digit = F.substring(to_cents(posted_value()).cast("string"), 1, 1)
    digits = lines.filter(posted_value().isNotNull()).select(
        "entity_id", first_digit.alias("leading")
    )
    digit_counts = [
        F.struct(
            F.lit(digit).alias("digit"),
            F.count_if(F.col("leading") == str(digit)).alias("line_count"),
            (F.count("*") * probability).alias("expected_count"),
        )
        for digit, probability in BENFORD_PROBABILITIES.items()
    ]
    chi_square = F.aggregate(
        "digits",
        F.lit(0.0),
        lambda acc, d: acc + (d.line_count - d.expected_count) ** 2 / d.expected_count,
    )
    return (
        digits.groupBy("entity_id")
        .agg(F.array(*digit_counts).alias("digits"))
        .withColumn("chi_square", chi_square)
        .select("entity_id", F.inline_outer("digits"), "chi_square")
    )


def sample_monetary_units(
    lines: DataFrame, interval: Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of the whole ledger.

    Line values are accumulated in entity and id order, and a line is selected whenever the running
    total reaches another multiple of ``interval``. ``hits`` counts the multiples a line covers.
    """
    interval_cents = int(interval * 100)
    if interval_cents <= 0:
        raise ValueError("The sampling interval must be at least one cent.")

    def count_intervals(cents: Column) -> Column:
        return F.call_function("div", cents, F.lit(interval_cents))

    values = lines.select("txn_id", "entity_id", to_cents(gross_value()).alias("cents"))
    cumulative = with_ordered_windows(
        values, (), {"end": running_sum("cents", ["entity_id", "txn_id"])}
    )
    running_total = F.col("end")
    cents = F.col("cents")
    return cumulative.select(
        "txn_id",
        "entity_id",
        from_cents(cents).alias("line_value"),
        from_cents(running_total).alias("cumulative_value"),
        (count_intervals(running_total) - count_intervals(running_total - cents)).alias(
            "hits"
        ),
    ).filter(F.col("hits") > 0)
