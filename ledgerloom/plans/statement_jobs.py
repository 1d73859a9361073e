"""Jobs that ingest XML statement exports.

Each job parses its documents once. Invalid records go to the ``quarantine`` table with a reason
instead of failing the job. A rerun overwrites the job's tables, and the output folder is marked as
unfinished until it completes. Each run saves its workbooks in a new folder under ``workbooks/``,
recorded in ``workbook_index``, so the current set never includes stale files from an earlier run.
"""

from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.lines import SIDES
from ledgerloom.functions.periods import ENTITY_YEAR_KEYS
from ledgerloom.operators.chart import attach_account_names, flag_known_accounts
from ledgerloom.operators.reconciliation import reconcile_balances, trial_balance
from ledgerloom.operators.statements import (
    cross_check_periods,
    flatten_statements,
    has_calendar_month,
    is_usable,
    get_latest_periods,
    parse_statements,
    statement_to_summary,
    with_statement_totals,
)
from ledgerloom.operators.summary_reports import monthly_pnl
from ledgerloom.operators.windows import materialize_numbered
from ledgerloom.plans.report_pack import (
    full_reports,
    publish_reports,
    get_report_scopes,
)
from ledgerloom.plans.running import report, run_concurrently
from ledgerloom.sources.publication import (
    database_publication,
    publication,
    reports_folder,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.statement_files import ALL_ACCOUNTS_CODE
from ledgerloom.sources.tables import Books, store_table, write_table
from ledgerloom.sources.workbooks import export_workbooks, save_workbooks

_LINEAGE_COLUMNS = ("statement_id",)
_AUDIT_COLUMNS = (*_LINEAGE_COLUMNS, "sides_equal", "balance_ok")


def convert_statements_to_workbooks(exports: DataFrame, output: str) -> DataFrame:
    """Save a workbook for every usable statement, and return the rows of all their sheets.

    Besides ``workbooks/``, the output has the tables ``workbook_index``, ``workbook_rows``,
    ``quarantine`` and ``document_counts``.
    """
    documents = materialize(parse_statements(exports), "documents")
    with publication(exports.sparkSession, output):
        workbook_rows, *_ = run_concurrently(
            exports.sparkSession,
            lambda: _publish_workbooks(documents, output),
            lambda: write_table(
                get_unusable_documents(documents), output, "quarantine"
            ),
            lambda: report(
                documents.groupBy("status").count(), output, "document_counts"
            ),
        )
    return workbook_rows


def statements_to_reports(exports: DataFrame, output: str) -> DataFrame:
    """Load all-accounts statements into ``monthly_summary`` and report profit and loss.

    Each month is loaded from the latest statement that covers it, and each loaded statement is also
    exported as a workbook. Rows that fail cross-checks are flagged in the report, not dropped.
    """
    documents = materialize(
        parse_statements(exports.filter(_is_all_accounts_statement())), "documents"
    )
    periods = statement_to_summary(documents)
    with database_publication(exports.sparkSession, output):
        summary, _ = run_concurrently(
            exports.sparkSession,
            lambda: _store_summary(
                get_latest_periods(cross_check_periods(periods)), output
            ),
            lambda: _store_quarantine(output, documents),
        )
        loaded_documents = documents.join(summary, "statement_id", "left_semi")
        profit_and_loss, _ = run_concurrently(
            exports.sparkSession,
            lambda: write_table(_build_pnl_with_checks(summary), output, "monthly_pnl"),
            lambda: _publish_workbooks(loaded_documents, output),
        )
    return profit_and_loss


def statements_to_journal(
    exports: DataFrame, accounts: DataFrame, output: str
) -> DataFrame:
    """Load single-account statements into ``transactions``, and return that table.

    Each month is loaded from the latest statement that covers it, with one line per non-zero debit
    or credit total, dated the last day of the month.
    """
    matched_exports = exports.join(accounts, "account_code", "left_semi")
    unmatched_exports = exports.join(accounts, "account_code", "left_anti")
    documents = materialize(parse_statements(matched_exports), "documents")
    periods = get_latest_periods(statement_to_summary(documents))
    with database_publication(exports.sparkSession, output):
        journal, _ = run_concurrently(
            exports.sparkSession,
            lambda: _store_journal(periods, accounts, output),
            lambda: _store_quarantine(output, documents, unmatched_exports),
        )
    return journal


def statements_to_report_pack(
    exports: DataFrame, accounts: DataFrame, output: str
) -> DataFrame:
    """Build a ledger database, workbooks and the sixteen ``reports/`` from exports and a chart.

    The journal is loaded from single-account statements and the summary from all-accounts
    statements; neither is derived from the other. ``reconciliation`` shows mismatches between the
    two, and ``trial_balance`` those between debits and credits. Rows that fail a check are kept.
    Returns the journal, summary and report row counts plus the scorecard for each entity and year.
    """
    spark = exports.sparkSession
    accounts = materialize(accounts, "chart")
    exports = flag_known_accounts(exports, accounts)
    has_valid_account = F.col("known_account") | _is_all_accounts_statement()
    documents = materialize(
        parse_statements(exports.filter(has_valid_account)), "documents"
    )
    checked_periods = cross_check_periods(statement_to_summary(documents))
    periods = materialize(get_latest_periods(checked_periods), "periods")
    loaded_documents = documents.join(periods, "statement_id", "left_semi")
    with database_publication(spark, output):
        *tables, _, _ = run_concurrently(
            spark,
            partial(store_table, accounts, output, "accounts"),
            partial(_store_journal, periods.filter("known_account"), accounts, output),
            partial(
                _store_summary, periods.filter(_is_all_accounts_statement()), output
            ),
            partial(
                _store_quarantine, output, documents, exports.filter(~has_valid_account)
            ),
            partial(_publish_workbooks, loaded_documents, output),
        )
        _, journal, summary = books = Books(*tables)
        with publication(spark, reports_folder(output)):
            reports, *_ = run_concurrently(
                spark,
                lambda: publish_reports(
                    spark, full_reports(books), reports_folder(output)
                ),
                lambda: write_table(trial_balance(journal), output, "trial_balance"),
                lambda: write_table(
                    reconcile_balances(summary, journal), output, "reconciliation"
                ),
            )
    counts = _count_rows_per_year(
        line_count=journal,
        summary_rows=summary,
        report_rows=get_report_scopes(reports, ENTITY_YEAR_KEYS),
    )
    return counts.join(reports["health_scorecard"], list(ENTITY_YEAR_KEYS), "left")


def get_unusable_documents(documents: DataFrame) -> DataFrame:
    """Return quarantine rows for missing, malformed and empty documents."""
    return _to_quarantine_rows(documents.filter(~is_usable()), F.col("status"))


def _is_all_accounts_statement() -> Column:
    return F.col("account_code") == ALL_ACCOUNTS_CODE


def _store_summary(periods: DataFrame, output: str) -> DataFrame:
    summary = materialize_numbered(
        periods, [*ENTITY_YEAR_KEYS, "month_no"], "summary_id"
    )
    return store_table(summary, output, "monthly_summary", _AUDIT_COLUMNS)


def _store_journal(periods: DataFrame, accounts: DataFrame, output: str) -> DataFrame:
    sort_columns = ["entity_id", "txn_date", "account_code", "txn_type"]
    lines = materialize_numbered(_to_journal_lines(periods), sort_columns, "txn_id")
    return store_table(
        attach_account_names(lines, accounts), output, "transactions", _LINEAGE_COLUMNS
    )


def _store_quarantine(
    output: str, documents: DataFrame, unknown: DataFrame | None = None
) -> None:
    """Quarantine unusable documents, undatable periods and exports for ``unknown`` accounts."""
    invalid_periods = statement_to_summary(documents).filter(~has_calendar_month())
    quarantine_dfs = [
        get_unusable_documents(documents),
        _to_quarantine_rows(
            invalid_periods, F.lit("undatable_period"), "period_pos", "month"
        ),
    ]
    if unknown is not None:
        quarantine_dfs.append(_to_quarantine_rows(unknown, F.lit("unknown_account")))
    write_table(union_all(quarantine_dfs), output, "quarantine")


def _count_rows_per_year(**tables: DataFrame) -> DataFrame:
    rows = union_all(
        table.select(*ENTITY_YEAR_KEYS, F.lit(name).alias("table"))
        for name, table in tables.items()
    )
    return rows.groupBy(*ENTITY_YEAR_KEYS).agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )


def _to_quarantine_rows(
    rows: DataFrame, reason: Column, *detail_columns: str
) -> DataFrame:
    return rows.select(
        *_get_lineage_columns(rows), reason.alias("reason"), *detail_columns
    )


def _get_lineage_columns(rows: DataFrame) -> list[str]:
    """Return the columns in ``rows`` that identify a document's source."""
    candidates = (
        "statement_id",
        "entity_id",
        "account_code",
        "start_year",
        "source_file",
    )
    return [name for name in candidates if name in rows.columns]


def _publish_workbooks(documents: DataFrame, output: str) -> DataFrame:
    sheets = with_statement_totals(flatten_statements(documents))
    workbook_rows = write_table(sheets, output, "workbook_rows")
    workbooks = export_workbooks(workbook_rows)
    if "source_file" in documents.columns:
        workbooks = workbooks.join(
            documents.select("statement_id", "source_file"), "statement_id"
        )
    folder = f"workbooks/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    index = save_workbooks(workbooks, f"{output}/{folder}")
    write_table(index.withColumn("folder", F.lit(folder)), output, "workbook_index")
    return workbook_rows


def _build_pnl_with_checks(summary: DataFrame) -> DataFrame:
    pnl = monthly_pnl(summary, keep=_AUDIT_COLUMNS)
    leading_columns = ["entity_id", "year", "month", "statement_id"]
    return pnl.select(
        *leading_columns, *pnl.drop("summary_id", *leading_columns).columns
    )


def _to_journal_lines(periods: DataFrame) -> DataFrame:
    txn_type = F.col("txn_type")
    return (
        periods.withColumn("txn_type", F.explode(F.lit(list(SIDES))))
        .select(
            "entity_id",
            "account_code",
            "year",
            "month",
            "txn_type",
            "statement_id",
            F.last_day(F.make_date("year", "month_no", F.lit(1))).alias("txn_date"),
            F.when(txn_type == "Debit", F.col("total_debit"))
            .otherwise(0)
            .alias("debit"),
            F.when(txn_type == "Credit", F.col("total_credit"))
            .otherwise(0)
            .alias("credit"),
            F.lit("Journal").alias("voucher_type"),
            F.col("received_at").alias("posted_at"),
        )
        .filter((F.col("debit") != 0) | (F.col("credit") != 0))
    )
