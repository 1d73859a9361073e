"""Jobs that create a ledger database: ``accounts``, ``transactions`` and ``monthly_summary``.

Each job also overwrites the audit tables ``quarantine``, ``control_totals`` and ``row_counts`` so
they never go stale. The output folder is marked as unfinished until all tables are written.
Existing ``reports/`` are marked as outdated until they are republished.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.money import total
from ledgerloom.operators.balances import OPENING_BALANCE, summarize_journal
from ledgerloom.operators.chart import attach_account_names, check_account_refs
from ledgerloom.operators.constraints import check_table
from ledgerloom.operators.postings import (
    derive_accruals,
    expand_postings,
    get_latest_submissions,
    build_posting_schedule,
)
from ledgerloom.operators.windows import materialize_numbered
from ledgerloom.plans.report_pack import publish_reports, short_reports
from ledgerloom.plans.running import report, run_concurrently
from ledgerloom.sources.publication import (
    database_publication,
    publication,
    reports_folder,
    require_finished,
)
from ledgerloom.sources.schemas import TABLES
from ledgerloom.sources.tables import (
    Books,
    get_book_table_names,
    conform_table,
    has_table,
    read_raw_table,
    store_table,
    write_table,
)

_MAX_REPORTED_VIOLATIONS = 10


class ConstraintViolation(ValueError):
    """Raised when a source table violates a not-null or unique constraint."""


def read_source_books(spark: SparkSession, root: str) -> Books:
    """Read the three raw tables, generating ids from 1 in file order if the id column is absent."""

    def read_with_ids(name: str) -> DataFrame:
        df = read_raw_table(spark, root, name)
        id_column = TABLES[name].columns[0]
        if id_column in df.columns:
            return df
        with_metadata = df.select("*", "_metadata.file_path", "_metadata.row_index")
        return materialize_numbered(
            with_metadata, ["file_path", "row_index"], id_column
        )

    return Books(*map(read_with_ids, get_book_table_names(spark, root)))


def load_ledger_tables(source: Books, output: str, replace: bool = True) -> DataFrame:
    """Validate and bulk-load the three tables; return row counts and control totals.

    Not-null and unique constraints are checked before any write. Lines whose account code is not
    in the stored chart go to the ``quarantine`` table. If ``replace`` is false, existing tables are
    left unchanged, and an error is raised if the job that wrote them did not finish.
    """
    spark = source.accounts.sparkSession
    books = Books(*map(conform_table, source, Books._fields))
    violations = union_all(map(check_table, books, Books._fields)).take(
        _MAX_REPORTED_VIOLATIONS
    )
    if violations:
        raise ConstraintViolation("; ".join(row.violation for row in violations))

    if not replace:
        require_finished(spark, output)
    mode = "overwrite" if replace else "ignore"
    skip_journal = not replace and has_table(spark, output, "transactions")
    lines = books.transactions.limit(0) if skip_journal else books.transactions
    journal_mode = "ignore" if skip_journal else "overwrite"
    with (database_publication if replace else publication)(spark, output):
        accounts = write_table(books.accounts, output, "accounts", mode)
        matched_lines = lines.join(accounts, "account_code", "left_semi").select(
            *lines.columns
        )
        unmatched_lines = check_account_refs(lines, accounts)
        journal, rejected, summary = run_concurrently(
            spark,
            lambda: write_table(matched_lines, output, "transactions", journal_mode),
            lambda: write_table(unmatched_lines, output, "quarantine", journal_mode),
            lambda: write_table(books.monthly_summary, output, "monthly_summary", mode),
        )
        return _report_totals(Books(accounts, journal, summary), rejected, output)


def build_ledger_database(
    measures: DataFrame,
    rules: DataFrame,
    accounts: DataFrame,
    output: str,
    opening: Decimal = OPENING_BALANCE,
) -> Books:
    """Build a database from monthly measures, overwriting any existing one in ``output``.

    The journal has one line per entity, month and posting rule, with its ``line_no`` in the month.
    Summaries aggregate those lines and are numbered per entity in calendar order.
    """
    spark = measures.sparkSession
    load_order = ["entity_id", "base_date"]
    months, lines_per_month = run_concurrently(
        spark,
        partial(
            materialize_numbered,
            get_latest_submissions(measures),
            load_order,
            "month_id",
        ),
        partial(_validate_and_count_rules, rules, accounts),
    )
    lines = (
        expand_postings(derive_accruals(months), rules)
        .withColumn(
            "txn_id", (F.col("month_id") - 1) * lines_per_month + F.col("line_no")
        )
        .withColumnRenamed("submitted_at", "posted_at")
    )
    journal = attach_account_names(lines, accounts)
    empty_quarantine = conform_table(journal, "transactions").limit(0)
    with database_publication(spark, output):
        *stored_tables, _ = run_concurrently(
            spark,
            partial(store_table, accounts, output, "accounts"),
            partial(store_table, journal, output, "transactions", keep=["line_no"]),
            partial(
                store_table,
                summarize_journal(lines, opening),
                output,
                "monthly_summary",
            ),
            partial(write_table, empty_quarantine, output, "quarantine"),
        )
        _report_totals(Books(*stored_tables), empty_quarantine, output)
    return Books(*stored_tables)


def build_and_report(
    measures: DataFrame,
    rules: DataFrame,
    accounts: DataFrame,
    output: str,
    opening: Decimal = OPENING_BALANCE,
) -> DataFrame:
    """Build the database, publish the short reports under ``reports/`` and return the scorecard."""
    books = build_ledger_database(measures, rules, accounts, output, opening)
    spark = measures.sparkSession
    folder = reports_folder(output)
    with publication(spark, folder):
        return publish_reports(spark, short_reports(books), folder)["health_scorecard"]


def _validate_and_count_rules(rules: DataFrame, accounts: DataFrame) -> int:
    """Count applicable rules, failing on an unknown account code before any table is replaced."""
    schedule = attach_account_names(build_posting_schedule(rules), accounts)
    return schedule.agg(F.count("account_name")).first()[0]


def _report_totals(books: Books, rejected: DataFrame, output: str) -> DataFrame:
    totals = report(_compute_control_totals(books, rejected), output, "control_totals")
    write_table(
        totals.selectExpr("table_name", "loaded_rows AS row_count"),
        output,
        "row_counts",
    )
    return totals


def _compute_control_totals(books: Books, rejected: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    columns_by_table = {
        "accounts": (zero, zero, zero),
        "transactions": (rejected.agg(F.count("*")).scalar(), "debit", "credit"),
        "monthly_summary": (zero, "total_debit", "total_credit"),
    }
    return union_all(
        getattr(books, name)
        .agg(
            F.count("*").alias("loaded_rows"),
            total(debit).alias("total_debit"),
            total(credit).alias("total_credit"),
        )
        .select(
            F.lit(name).alias("table_name"),
            "loaded_rows",
            rejected_count.alias("rejected_rows"),
            "total_debit",
            "total_credit",
        )
        for name, (rejected_count, debit, credit) in columns_by_table.items()
    )
