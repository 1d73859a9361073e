"""The command line: ``python -m ledgerloom COMMAND ...``, or the same through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import ENTITY_YEAR_KEYS
from ledgerloom.operators.balances import OPENING_BALANCE
from ledgerloom.plans import database, ledger_store, report_pack, statement_jobs
from ledgerloom.plans.adhoc import run_sql
from ledgerloom.plans.audit_trail import AuditTrail, journal_audit_trail
from ledgerloom.plans.clean_ledger import build_clean_ledger
from ledgerloom.plans.summary_refresh import StoredSummary
from ledgerloom.plans.year_end_close import close_financial_years
from ledgerloom.queries.catalog import named_queries
from ledgerloom.sources import tables
from ledgerloom.sources.filesystem import qualify_path
from ledgerloom.sources.statement_files import read_statements, stream_statements
from ledgerloom.streaming.journal_feed import CorrectedTotalsStream, FeedQualityStream
from ledgerloom.streaming.ledger_totals import (
    MonthlySummaryStream,
    VoucherActivityStream,
)
from ledgerloom.streaming.posting_alerts import PostingAlertStream
from ledgerloom.streaming.review_matches import ReviewMatchStream
from ledgerloom.streaming.statement_ingest import StatementIngestStream

# Streaming state grows with the entities, so by default it is kept off the executors' heaps.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Beyond so many groups in a task, Spark sorts its input instead of keeping sketches in a hash map.
# Its own limit of 128 is below the accounts times the years of any real ledger.
AGG_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_AGG_FALLBACK_THRESHOLD = 2048

# Each streaming job with the tables that it reads once, and the tables that it follows.
_STREAMS = {
    "statement-ingest": (StatementIngestStream, [], ["statement_exports"]),
    "monthly-summary": (MonthlySummaryStream, [], ["journal_lines"]),
    "voucher-activity": (VoucherActivityStream, [], ["journal_lines"]),
    "posting-alerts": (PostingAlertStream, [], ["journal_lines"]),
    "review-matches": (ReviewMatchStream, [], ["journal_lines", "audit_reviews"]),
    "feed-quality": (FeedQualityStream, ["accounts"], ["journal_feed"]),
    "corrected-totals": (
        CorrectedTotalsStream,
        ["journal_lines", "accounts"],
        ["journal_feed"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"ledgerloom {args.command}").getOrCreate()
    if args.output and qualify_path(spark, args.output) == qualify_path(
        spark, args.input
    ):
        parser.error(
            "the output folder must differ from the input, whose tables it could replace"
        )
    args.run(spark, args).show(args.show, truncate=False)


def _convert_statements(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a workbook for every XML statement."""
    exports = read_statements(spark, args.input)
    return statement_jobs.convert_statements_to_workbooks(exports, args.output)


def _statements_to_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load statements of whole books as the monthly summary, and report profit and loss."""
    exports = read_statements(spark, args.input, args.start_year)
    return statement_jobs.statements_to_reports(exports, args.output)


def _statements_to_journal(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load statements of single accounts as a journal."""
    exports = read_statements(spark, args.input, args.start_year)
    accounts = tables.read_table(spark, args.chart or args.input, "accounts")
    return statement_jobs.statements_to_journal(exports, accounts, args.output)


def _statements_to_pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn statements into a ledger database, workbooks and the sixteen reports."""
    exports = read_statements(spark, args.input, args.start_year)
    accounts = tables.read_table(spark, args.chart or args.input, "accounts")
    return statement_jobs.statements_to_report_pack(exports, accounts, args.output)


def _build_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a ledger database from monthly measures."""
    inputs = tables.read_tables(
        spark, args.input, "monthly_measures", "posting_rules", "accounts"
    )
    return database.build_ledger_database(
        *inputs, args.output, args.opening
    ).monthly_summary


def _build_and_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a ledger database from monthly measures, and publish the short reports."""
    inputs = tables.read_tables(
        spark, args.input, "monthly_measures", "posting_rules", "accounts"
    )
    return database.build_and_report(*inputs, args.output, args.opening)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load chart, journal and summary as a ledger database, under their constraints."""
    source = database.read_source_books(spark, args.input)
    return database.load_ledger_tables(
        source, args.output, replace=not args.only_absent
    )


def _report_pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the sixteen standard reports."""
    books = tables.read_books(spark, args.input)
    return report_pack.run_report_pack(books, args.output, args.short, args.by)


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the feed's valid new lines to a stored ledger."""
    known = tables.read_tables(spark, args.input, "journal_lines", "accounts")
    feed = tables.read_feed(spark, args.input)
    return (
        ledger_store.load_journal_feed(feed, *known, args.output)
        .groupBy("outcome")
        .count()
    )


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the feed's new and corrected lines into a stored ledger."""
    known = tables.read_tables(spark, args.input, "journal_lines", "accounts")
    feed = tables.read_feed(spark, args.input)
    merged = ledger_store.merge_journal_corrections(feed, *known, args.output)
    return merged.groupBy("change_kind").count()


def _clean_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the journal with repaired texts and without double postings, as a database."""
    outcomes = build_clean_ledger(
        *_read_journal_and_accounts(spark, args), args.output, args.opening
    )
    return outcomes.groupBy("outcome").count()


def _close_years(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Post the year-end closing entries to a stored ledger."""
    return close_financial_years(*_read_journal_and_accounts(spark, args), args.output)


def _audit_trail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the feed to the stored history of all versions of all lines."""
    feed = tables.read_feed(spark, args.input)
    versions = journal_audit_trail(
        feed, *_read_journal_and_accounts(spark, args), args.output
    )
    return AuditTrail(spark, args.output).as_of(args.as_of) if args.as_of else versions


def _read_journal_and_accounts(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return tables.read_tables(
        spark, args.input, tables.resolve_journal_name(spark, args.input), "accounts"
    )


def _refresh_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply newly delivered lines to a stored monthly summary."""
    summary = StoredSummary(spark, args.output, args.opening)
    summary.refresh(args.input, args.entered_before)
    return summary.current()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job."""

    def follow(name: str) -> DataFrame:
        if name == "statement_exports":
            return stream_statements(
                spark, args.input, args.start_year, args.files_per_batch
            )
        return tables.stream_table(spark, args.input, name, args.files_per_batch)

    _set_conf_default(spark, STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    kind, fixed, followed = _STREAMS[args.job]
    job = kind(spark, args.output, *tables.read_tables(spark, args.input, *fixed))
    job.start(*map(follow, followed), every=args.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query; `list` shows the names."""
    if args.name.startswith("approx_"):
        _set_conf_default(
            spark, AGG_FALLBACK_THRESHOLD_SETTING, _AGG_FALLBACK_THRESHOLD
        )
    result = named_queries()[args.name](spark, args.input)
    return tables.write_table(result, args.output, args.name) if args.output else result


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer Spark SQL over the tables of a folder."""
    result = run_sql(spark, args.input, args.text)
    return tables.write_table(result, args.output, "answer") if args.output else result


def _set_conf_default(spark: SparkSession, setting: str, value: str | int) -> None:
    """Apply a setting, unless the application was submitted with a value of its own."""
    if not spark.sparkContext.getConf().contains(setting):
        spark.conf.set(setting, value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Accounting jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, needs_output: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument(
            "input", help="folder of tables or, for statements, of XML files"
        )
        sub.add_argument(
            "output" if needs_output else "--output", help="folder to write to"
        )
        sub.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return sub

    command(_convert_statements)
    to_reports = command(_statements_to_reports)
    to_journal = command(_statements_to_journal)
    to_pack = command(_statements_to_pack)
    build = command(_build_database)
    build_and_report = command(_build_and_report)
    load = command(_load_tables)
    load.add_argument(
        "--only-absent", action="store_true", help="keep tables that exist"
    )
    pack = command(_report_pack)
    pack.add_argument("--short", action="store_true", help="use the short forms")
    pack.add_argument(
        "--by",
        nargs="*",
        default=ENTITY_YEAR_KEYS,
        help="scope: entity_id, year or none",
    )
    command(_load_feed)
    command(_merge_feed)
    clean = command(_clean_ledger)
    command(_close_years)
    trail = command(_audit_trail)
    trail.add_argument(
        "--as-of", type=datetime.fromisoformat, help="show the ledger at this time"
    )
    refresh = command(_refresh_summary)
    refresh.add_argument(
        "--entered-before", type=datetime.fromisoformat, help="leave later lines"
    )
    stream = command(_stream)
    stream.add_argument("--job", choices=_STREAMS, required=True)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    query = command(_query, needs_output=False)
    query.add_argument("name", choices=named_queries(), metavar="name")
    command(_sql, needs_output=False).add_argument("text", help="one SQL statement")
    commands.add_parser("list", help="Show the named queries.")

    for sub in (to_journal, to_pack):
        sub.add_argument(
            "--chart", help="folder with the accounts table, if not the input"
        )
    for sub in (to_reports, to_journal, to_pack, stream):
        sub.add_argument(
            "--start-year", type=int, help="for XML files whose path gives none"
        )
    for sub in (build, build_and_report, clean, refresh):
        sub.add_argument(
            "--opening", type=Decimal, default=OPENING_BALANCE, help="first balance"
        )
    return parser
