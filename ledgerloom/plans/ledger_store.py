"""Ledger storage and the jobs that append or upsert a raw feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.frames import get_latest_records, get_earliest_records
from ledgerloom.operators.feed import (
    TYPED_FIELDS,
    rejected_rows,
    valid_lines,
    validate_feed,
)
from ledgerloom.plans.running import run_concurrently
from ledgerloom.sources.buckets import BucketedTable
from ledgerloom.sources.increments import IncrementalTable
from ledgerloom.sources.schemas import JOURNAL, JOURNAL_FEED
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import conform_table

_REPLACED_COLUMNS = (
    "entity_id",
    "year",
    "month",
    "debit",
    "credit",
    "feed_id",
    "change_kind",
)


class LedgerStore:
    """The ``ledger`` and ``quarantine`` tables in a folder. Not safe for concurrent writers.

    The ledger is initialized from a snapshot of the given lines. Each job writes all its changes as
    one increment, so it cannot lose a stored line, and reads only the buckets of the affected ids.
    Every line records its source ``feed_id``, which makes reruns idempotent, and its
    ``change_kind`` relative to the initial snapshot: ``kept``, ``updated``, ``inserted`` or, for a
    year-end closing entry, ``closing``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ledger_schema = JOURNAL.schema.add("feed_id", "long").add(
            "change_kind", "string"
        )
        quarantine_schema = JOURNAL_FEED.schema.add("reason", "string")
        self.spark = spark
        self.ledger = BucketedTable(
            spark, f"{folder}/ledger", ledger_schema, ["txn_id"]
        )
        self.quarantine = IncrementalTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["feed_id"]
        )

    def open(self, lines: DataFrame) -> None:
        """Write the initial snapshot unless the ledger is already initialized."""
        if not self.ledger.increments():
            self.post(lines, "kept")

    def post(self, lines: DataFrame, change_kind: str) -> None:
        """Write non-feed lines as the next increment, with a null ``feed_id``."""
        lineage = {
            "feed_id": F.lit(None).cast("bigint"),
            "change_kind": F.lit(change_kind),
        }
        lines = conform_table(lines, "transactions").withColumns(lineage)
        self.ledger.write(lines, self.ledger.next_increment())

    def corrections(self, validated: DataFrame, increment: int) -> DataFrame:
        """Return feed lines newer than any stored version, with the old values in ``replaces``."""
        incoming = valid_lines(validated)
        existing = self.ledger.lookup(incoming, before=increment).select(
            "txn_id", F.struct(*_REPLACED_COLUMNS).alias("replaces")
        )
        previous = F.col("replaces")
        is_new = previous.isNull() | (previous.change_kind == "inserted")
        return (
            get_latest_records(incoming, ["txn_id"], "feed_id")
            .join(existing, "txn_id", "left")
            .filter(previous.feed_id.isNull() | (previous.feed_id < F.col("feed_id")))
            .withColumn("change_kind", F.when(is_new, "inserted").otherwise("updated"))
        )


def load_journal_feed(
    feed: DataFrame, lines: DataFrame, accounts: DataFrame, folder: str
) -> DataFrame:
    """Append the feed's valid new lines to the stored ledger and quarantine its other rows.

    Returns each feed row's ``outcome``: ``loaded`` (with the stored values), a rejection reason
    from `validate_feed`, or ``duplicate_key`` if the ledger or an earlier valid row has its id.
    """
    feed = conform_table(feed, "journal_feed")
    store, validated = _open_and_validate(feed, lines, accounts, folder)
    increment = store.ledger.next_increment()
    incoming = valid_lines(validated)
    existing = store.ledger.lookup(incoming, before=increment)
    new_lines = get_earliest_records(incoming, ["txn_id"], "feed_id").join(
        existing, "txn_id", "left_anti"
    )
    store.ledger.write(
        new_lines.withColumn("change_kind", F.lit("inserted")), increment
    )

    feed_lines = store.ledger.current().filter(F.col("feed_id").isNotNull())
    loaded = feed_lines.select("feed_id", F.lit("loaded").alias("fate"), *TYPED_FIELDS)
    outcome = F.coalesce("fate", "reason", F.lit("duplicate_key"))
    outcomes = (
        validated.select("feed_id", "txn_id", "reason")
        .distinct()
        .join(loaded, "feed_id", "left")
        .select("feed_id", "txn_id", outcome.alias("outcome"), *TYPED_FIELDS)
    )
    outcomes = materialize(outcomes, "feed-outcomes")
    rejected = outcomes.filter(F.col("outcome") != "loaded")
    reasons = rejected.select("feed_id", F.col("outcome").alias("reason"))
    store.quarantine.write(feed.distinct().join(reasons, "feed_id"), increment)
    return outcomes


def merge_journal_corrections(
    feed: DataFrame, lines: DataFrame, accounts: DataFrame, folder: str
) -> DataFrame:
    """Upsert the feed into the stored ledger, and return the ledger.

    Keeps the latest valid version of each line. Invalid rows are quarantined and never supersede a
    valid version.
    """
    feed = conform_table(feed, "journal_feed")
    store, validated = _open_and_validate(feed, lines, accounts, folder)
    increment = store.ledger.next_increment()
    run_concurrently(
        store.spark,
        lambda: store.quarantine.write(rejected_rows(validated), increment),
        lambda: store.ledger.write(store.corrections(validated, increment), increment),
    )
    return store.ledger.current()


def _open_and_validate(
    feed: DataFrame, lines: DataFrame, accounts: DataFrame, folder: str
) -> tuple[LedgerStore, DataFrame]:
    store = LedgerStore(feed.sparkSession, folder)
    _, validated = run_concurrently(
        store.spark,
        lambda: store.open(lines),
        lambda: materialize(validate_feed(feed, accounts), "validated-feed"),
    )
    return store, validated
