"""Parse XML statement exports into cleaned, dated period rows.

`parse_statements` parses each export into one *document* row, and `flatten_statements` explodes
documents into *period rows*. Neither shuffles: a document is flattened in the task that reads it.
A bad document must not fail the job, so sums and differences that overflow the money type are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.frames import get_latest_records
from ledgerloom.functions.money import (
    as_money_or_null,
    null_to_zero,
    is_within_tolerance,
)
from ledgerloom.functions.periods import month_number
from ledgerloom.functions.text import strip
from ledgerloom.operators.cleaning import clean_amounts
from ledgerloom.operators.windows import lag, with_ordered_windows
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.statement_xml import AMOUNT_TAGS, parse_statement_xml

AMOUNTS = tuple(AMOUNT_TAGS)
PERIOD_COLUMNS = ("period_pos", "month", *AMOUNTS)
_MOVEMENT_COLUMNS = ("debit_amount", "credit_amount")

# Exports that share this key are versions of the same statement.
VERSION_KEY = ("entity_id", "account_code", "start_year")


def parse_statements(exports: DataFrame) -> DataFrame:
    """Replace each export's ``xml_text`` with its raw ``labels`` and ``blocks`` and a ``status``.

    The status is the first match of: ``missing`` (null text), ``malformed``, ``empty`` (no labels
    or no blocks), ``uneven`` (label and block counts differ), otherwise ``ok``.
    """
    passthrough_cols = [name for name in exports.columns if name != "xml_text"]
    label_count = F.size("content.labels")
    block_count = F.size("content.blocks")
    status = (
        F.when(F.col("xml_text").isNull(), "missing")
        .when(F.col("content").isNull(), "malformed")
        .when(F.least(label_count, block_count) == 0, "empty")
        .when(label_count != block_count, "uneven")
        .otherwise("ok")
    )
    parsed_df = exports.withColumn("content", parse_statement_xml(F.col("xml_text")))
    return parsed_df.select(
        *passthrough_cols, status.alias("status"), "content.labels", "content.blocks"
    )


def is_usable() -> Column:
    """Return whether a document produces at least one period row."""
    return F.col("status").isin("ok", "uneven")


def audit_statements(documents: DataFrame) -> DataFrame:
    """Return each document's status and counts, so that bad files can be requested again."""
    label_count = F.array_size("labels")
    block_count = F.array_size("blocks")
    return documents.select(
        "statement_id",
        "entity_id",
        "status",
        label_count.alias("label_count"),
        block_count.alias("block_count"),
        F.least(label_count, block_count).alias("period_rows"),
    )


def pair_periods(documents: DataFrame) -> DataFrame:
    """Explode into one row per ``label`` and ``block``, zipped by position; drop unpaired ones."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("labels", "blocks")
    ]
    pair_count = F.least(F.array_size("labels"), F.array_size("blocks"))
    pairs = F.slice(F.arrays_zip("labels", "blocks"), 1, pair_count)
    return documents.select(
        *passthrough_cols, F.posexplode(pairs).alias("index", "pair")
    ).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("period_pos"),
        F.col("pair.labels").alias("label"),
        F.col("pair.blocks").alias("block"),
    )


def clean_period_labels(pairs: DataFrame) -> DataFrame:
    """Add ``month``: the stripped label, or ``Month_<position>`` for an element without text."""
    default_label = F.format_string("Month_%d", "period_pos")
    return pairs.withColumn("month", F.coalesce(strip("label"), default_label))


def extract_amounts(pairs: DataFrame) -> DataFrame:
    """Replace ``block`` with the raw text of its first debit, credit and closing balance."""
    return pairs.select("*", "block.*").drop("block")


def flatten_statements(documents: DataFrame) -> DataFrame:
    """Return one row per period, with a cleaned label and 0 for missing or unparseable amounts."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("status", "labels", "blocks")
    ]
    raw_amounts_df = extract_amounts(clean_period_labels(pair_periods(documents)))
    return clean_amounts(raw_amounts_df, AMOUNTS).select(
        *passthrough_cols, *PERIOD_COLUMNS
    )


def statement_totals(periods: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each statement's ``period_rows``, debit and credit sums, and last closing balance."""
    return periods.groupBy("statement_id", *keep).agg(
        F.max("period_pos").alias("period_rows"),
        *(as_money_or_null(F.sum(name)).alias(name) for name in _MOVEMENT_COLUMNS),
        F.max_by("closing_balance", "period_pos").alias("closing_balance"),
    )


def with_statement_totals(periods: DataFrame) -> DataFrame:
    """Append a row labelled ``Total`` to each statement's period rows; see `statement_totals`."""
    statement_window = Window.partitionBy("statement_id")
    period_row = F.struct(*PERIOD_COLUMNS)
    total_row = F.struct(
        (F.col("period_pos") + 1).alias("period_pos"),
        F.lit("Total").alias("month"),
        *(
            as_money_or_null(F.sum(name).over(statement_window)).alias(name)
            for name in _MOVEMENT_COLUMNS
        ),
        "closing_balance",
    )
    # Emit the total with the last period. A union with an aggregate would parse documents twice.
    is_last = F.col("period_pos") == F.max("period_pos").over(statement_window)
    output_rows = F.when(is_last, F.array(period_row, total_row)).otherwise(
        F.array(period_row)
    )
    return periods.select("statement_id", output_rows.alias("emitted")).select(
        "statement_id", F.inline_outer("emitted")
    )


def statement_to_summary(documents: DataFrame) -> DataFrame:
    """Convert documents to monthly summary rows, inferring the ``year`` that statements omit.

    The year starts at ``start_year`` and increments whenever a month number is lower than the
    previous one. Rows with non-month labels have a null ``month_no`` and carry the year forward.
    """
    indexed_months = F.transform(
        "labels",
        lambda label, index: F.struct(
            (index + 1).alias("position"), month_number(strip(label)).alias("number")
        ),
    )
    months = F.col("months")
    rollovers = F.filter(
        months, lambda month, index: month.number < F.get(months, index - 1).number
    )
    with_rollovers_df = (
        documents.withColumn(
            "months", F.filter(indexed_months, lambda month: month.number.isNotNull())
        )
        .withColumn("year_turns", rollovers.position)
        .drop("months")
    )
    year_offset = F.size(
        F.filter("year_turns", lambda position: position <= F.col("period_pos"))
    )
    return (
        flatten_statements(with_rollovers_df)
        .withColumnsRenamed(
            {"debit_amount": "total_debit", "credit_amount": "total_credit"}
        )
        .withColumns(
            {
                "month_no": month_number(),
                "year": F.col("start_year") + year_offset,
                "net_profit_loss": as_money_or_null(
                    F.col("total_credit") - F.col("total_debit")
                ),
            }
        )
        .drop("year_turns")
    )


def has_calendar_month() -> Column:
    """Return whether a `statement_to_summary` row has both a month number and a start year."""
    return F.col("month_no").isNotNull() & F.col("start_year").isNotNull()


def cross_check_periods(periods: DataFrame) -> DataFrame:
    """Add ``sides_equal`` and ``balance_ok`` (the balance reconciles with the previous row).

    Rows are compared within a document, so ``balance_ok`` is null for each document's first row.
    """
    statement_window = Window.partitionBy("statement_id").orderBy("period_pos")
    expected_balance = F.lag("closing_balance").over(statement_window) + F.col(
        "net_profit_loss"
    )
    return periods.withColumns(
        {
            "sides_equal": F.col("total_debit") == F.col("total_credit"),
            "balance_ok": is_within_tolerance(
                F.col("closing_balance") - expected_balance
            ),
        }
    )


def get_latest_periods(periods: DataFrame) -> DataFrame:
    """Deduplicate by entity, account and calendar month; keep the latest statement's last row."""
    period_key = ("entity_id", "account_code", "year", "month")
    return get_latest_records(
        periods.filter(has_calendar_month()), period_key, "statement_id", "period_pos"
    )


def statement_restatements(documents: DataFrame) -> DataFrame:
    """Return the periods that differ from a statement's previous version, matched by position."""
    usable_df = materialize(documents, "documents").filter(is_usable())
    version_pairs_df = with_ordered_windows(
        usable_df.select(*VERSION_KEY, "statement_id"),
        VERSION_KEY,
        {"prev_statement_id": lag("statement_id", ["statement_id"])},
    ).filter(F.col("prev_statement_id").isNotNull())
    exploded_pairs_df = version_pairs_df.select(
        "statement_id",
        "prev_statement_id",
        F.explode(F.array("statement_id", "prev_statement_id")).alias("side_id"),
    )
    contents_df = usable_df.select(
        F.col("statement_id").alias("side_id"), "labels", "blocks"
    )
    is_newer = F.col("side_id") == F.col("statement_id")
    period = F.struct("month", *AMOUNTS)
    comparison_df = (
        flatten_statements(exploded_pairs_df.join(contents_df, "side_id"))
        .groupBy("statement_id", "period_pos", "prev_statement_id")
        .agg(
            F.max(F.when(is_newer, period)).alias("newer"),
            F.max(F.when(~is_newer, period)).alias("older"),
        )
    )
    newer, older = F.col("newer"), F.col("older")
    change_kind = (
        F.when(older.isNull(), "added")
        .when(newer.isNull(), "removed")
        .otherwise("changed")
    )

    def compute_delta(amount_col: str) -> Column:
        return as_money_or_null(
            null_to_zero(newer[amount_col]) - null_to_zero(older[amount_col])
        )

    return comparison_df.filter(~newer.eqNullSafe(older)).select(
        "statement_id",
        "period_pos",
        "prev_statement_id",
        change_kind.alias("change_kind"),
        F.coalesce(newer.month, older.month).alias("month"),
        compute_delta("debit_amount").alias("debit_change"),
        compute_delta("credit_amount").alias("credit_change"),
        compute_delta("closing_balance").alias("closing_change"),
    )
