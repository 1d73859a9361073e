"""Incrementally refresh a stored monthly summary without rereading processed lines."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import (
    ENTITY_PERIOD_KEYS,
    is_calendar_month,
    timestamp_ntz_literal,
)
from ledgerloom.operators.balances import (
    OPENING_BALANCE,
    monthly_rollup,
    roll_forward_balance,
)
from ledgerloom.sources.increments import IncrementalTable
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    resolve_journal_name,
    read_table_files,
    list_table_files,
)

# Maximum ledger files per step. Also limits the number of paths collected to the driver.
FILES_PER_STEP = 10_000

_AMOUNT_COLUMNS = ("total_debit", "total_credit", "closing_balance")
_SUMMARY_SCHEMA = (
    "entity_id bigint, year int, month string, total_debit decimal(18,2), "
    "total_credit decimal(18,2), closing_balance decimal(18,2)"
)
_PROGRESS_SCHEMA = "file string, size bigint, waiting_from timestamp_ntz"


class LedgerRewrittenError(RuntimeError):
    """Raised when a previously processed ledger file has been deleted or modified."""


class StoredSummary:
    """The ``summary`` table in a folder and its ``progress`` checkpoint of processed ledger files.

    The ledger must only grow by appending files; their ``posted_at`` values may be out of order or
    null. A file partially processed due to a cutoff records that cutoff in ``waiting_from``. A step
    commits by writing its checkpoint last, so an interrupted step is safely rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, opening: Decimal = OPENING_BALANCE
    ):
        self.spark = spark
        self.opening = opening
        self.months = IncrementalTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, ENTITY_PERIOD_KEYS
        )
        self.progress = IncrementalTable(
            spark, f"{folder}/progress", _PROGRESS_SCHEMA, ["file"]
        )

    def steps(self) -> int:
        """Return the number of committed steps; see `changes_since`."""
        return self.progress.next_increment()

    def refresh(self, ledger_root: str, entered_before: datetime | None = None) -> None:
        """Process new journal lines in ``ledger_root`` and upsert the changed months.

        A late-arriving line changes its month's totals and all later balances of its entity. If
        ``entered_before`` is set, lines with a null timestamp or one at or after the cutoff are
        deferred to a later refresh.
        """
        journal_name = resolve_journal_name(self.spark, ledger_root)
        files = materialize(
            list_table_files(self.spark, ledger_root, journal_name), "ledger-files"
        )
        if (
            unmatched := self.progress.current()
            .join(files, ["file", "size"], "left_anti")
            .first()
        ):
            raise LedgerRewrittenError(
                f"{unmatched.file} is gone or has changed; start a new summary."
            )

        cutoff = (
            timestamp_ntz_literal(entered_before)
            if entered_before
            else F.lit(None).cast("timestamp_ntz")
        )
        has_more = F.col("waiting_from").isNotNull() & _is_before_cutoff(
            F.col("waiting_from"), cutoff
        )
        while True:
            checkpoint = (
                self.progress.current().withColumn("has_more", has_more).drop("size")
            )
            pending_files = files.join(checkpoint, "file", "left").filter(
                "has_more IS NOT FALSE"
            )
            pending_files = materialize(
                pending_files.limit(FILES_PER_STEP), "due-files"
            )
            paths = [row.path for row in pending_files.select("path").collect()]
            if paths:
                self._apply(
                    read_table_files(self.spark, ledger_root, journal_name, paths),
                    pending_files,
                    cutoff,
                )
            if len(paths) < FILES_PER_STEP:
                return

    def current(self) -> DataFrame:
        return self.months.current(before=self.steps())

    def changes_since(self, step_count: int) -> DataFrame:
        """Return the summary with ``change_kind`` relative to its state after ``step_count`` steps.

        Each month is ``new``, ``restated`` (a total changed), ``rebalanced`` (only the closing
        balance changed) or ``unchanged``.
        """
        return _classify_changes(self.current(), self.months.current(before=step_count))

    def _apply(self, lines: DataFrame, files: DataFrame, cutoff: Column) -> None:
        step, posted_at = self.steps(), F.col("posted_at")
        is_processed = F.coalesce(posted_at < F.col("waiting_from"), F.lit(False))
        should_process = (
            ~is_processed & _is_before_cutoff(posted_at, cutoff) & is_calendar_month()
        )
        new_lines = lines.join(F.broadcast(files), "file").filter(should_process)
        deltas = materialize(monthly_rollup(new_lines), "added-months")

        existing = self.months.current(before=step).join(
            deltas, "entity_id", "left_semi"
        )
        combined = existing.unionByName(
            deltas, allowMissingColumns=True
        ).withColumnsRenamed({"total_debit": "debit", "total_credit": "credit"})
        recomputed = roll_forward_balance(monthly_rollup(combined), self.opening)
        changes = _classify_changes(recomputed, existing).filter(
            F.col("change_kind") != "unchanged"
        )
        self.months.write(changes, step)

        deferred = lines.filter(~_is_before_cutoff(posted_at, cutoff)).select(
            "file", cutoff.alias("waiting_from")
        )
        checkpoint = files.drop("waiting_from").join(
            deferred.distinct(), "file", "left"
        )
        self.progress.write(checkpoint, step)


def refresh_monthly_summary(
    spark: SparkSession, ledger_root: str, folder: str, first_cut: datetime
) -> DataFrame:
    """Build the summary up to ``first_cut``, apply the remaining lines and classify the changes."""
    summary = StoredSummary(spark, folder)
    summary.refresh(ledger_root, entered_before=first_cut)
    baseline_steps = summary.steps()
    summary.refresh(ledger_root)
    return summary.changes_since(baseline_steps)


def _is_before_cutoff(timestamp: Column, cutoff: Column) -> Column:
    """Check ``timestamp < cutoff``. A null cutoff matches all rows; any other excludes nulls."""
    return F.coalesce(timestamp < cutoff, cutoff.isNull())


def _classify_changes(months: DataFrame, baseline: DataFrame) -> DataFrame:
    previous = F.col("was")
    debit_changed, credit_changed, balance_changed = (
        F.col(name) != previous[name] for name in _AMOUNT_COLUMNS
    )
    change_kind = (
        F.when(previous.isNull(), "new")
        .when(debit_changed | credit_changed, "restated")
        .when(balance_changed, "rebalanced")
        .otherwise("unchanged")
    )
    baseline_amounts = baseline.select(
        *ENTITY_PERIOD_KEYS, F.struct(*_AMOUNT_COLUMNS).alias("was")
    )
    return months.join(baseline_amounts, list(ENTITY_PERIOD_KEYS), "left").select(
        *ENTITY_PERIOD_KEYS, *_AMOUNT_COLUMNS, change_kind.alias("change_kind")
    )
