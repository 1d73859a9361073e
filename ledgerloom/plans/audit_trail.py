"""Track the full version history of journal lines to support point-in-time ledger queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import timestamp_ntz_literal
from ledgerloom.operators.feed import rejected_rows, valid_lines, validate_feed
from ledgerloom.operators.windows import (
    lead,
    lag,
    row_number,
    running_max,
    with_ordered_windows,
)
from ledgerloom.plans.running import run_concurrently
from ledgerloom.sources.buckets import BucketedTable
from ledgerloom.sources.increments import IncrementalTable
from ledgerloom.sources.schemas import JOURNAL, JOURNAL_FEED
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import conform_table

COMPARED_FIELDS = [
    name for name in JOURNAL.columns if name not in ("txn_id", "posted_at")
]


class AuditTrail:
    """Manage the ``history`` and ``quarantine`` tables in a directory, for one writer at a time.

    A line's versions are its stored row, if any, followed by its valid feed rows in ``feed_id``
    order. Each is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
    unbounded. A version timestamped before its predecessor takes the predecessor's
    ``valid_from``, so validity intervals never overlap.
    """

    def __init__(self, spark: SparkSession, root: str):
        history_schema = (
            JOURNAL.schema.add("feed_id", "long")
            .add("version_no", "integer")
            .add("valid_from", "timestamp_ntz")
            .add("valid_to", "timestamp_ntz")
            .add("changed_fields", "string")
        )
        quarantine_schema = JOURNAL_FEED.schema.add("reason", "string")
        self.spark = spark
        self.history = BucketedTable(
            spark, f"{root}/history", history_schema, ["txn_id", "version_no"]
        )
        self.quarantine = IncrementalTable(
            spark, f"{root}/quarantine", quarantine_schema, ["feed_id"]
        )

    def open(self, lines: DataFrame) -> None:
        """Write each line as version 1, unless the history is already initialized."""
        if not self.history.increments():
            initial_df = conform_table(lines, "transactions").selectExpr(
                "*", "1 AS version_no", "posted_at AS valid_from"
            )
            empty_df = self.history.current()
            self.history.write(
                empty_df.unionByName(initial_df, allowMissingColumns=True), 0
            )

    def extend(self, feed: DataFrame, accounts: DataFrame) -> None:
        """Merge a feed batch's new versions into the history and quarantine its invalid rows.

        Only lines referenced by the batch are read. All their versions are renumbered, so
        late-arriving versions are ordered correctly.
        """
        increment = self.history.next_increment()
        validated_df = validate_feed(conform_table(feed, "journal_feed"), accounts)
        validated_df = materialize(validated_df, "validated-feed")
        incoming_df = valid_lines(validated_df)
        versions_df = (
            self.history.lookup(incoming_df)
            .select(*incoming_df.columns)
            .union(incoming_df)
        )
        versions_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                versions_df.dropDuplicates(["txn_id", "feed_id"]), "versions"
            ),
            lambda: self.quarantine.write(rejected_rows(validated_df), increment),
        )
        self.history.write(number_versions(versions_df), increment)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the journal as of ``timestamp``."""
        as_of_ts = timestamp_ntz_literal(timestamp)
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
        return (
            self.history.current()
            .filter(has_started & not_expired)
            .select(*JOURNAL.columns)
        )


def journal_audit_trail(
    feed: DataFrame, lines: DataFrame, accounts: DataFrame, root: str
) -> DataFrame:
    """Create or extend the `AuditTrail` under ``root`` and return its full version history."""
    trail = AuditTrail(lines.sparkSession, root)
    trail.open(lines)
    trail.extend(feed, accounts)
    return trail.history.current()


def number_versions(versions: DataFrame) -> DataFrame:
    """Add the version number, validity interval and ``changed_fields`` to each version.

    The input must contain every version of the lines it covers.
    """
    order = ["feed_id"]
    window_functions = {
        "version_no": row_number(order),
        "valid_from": running_max("posted_at", order),
        "before": lag(F.struct(*COMPARED_FIELDS), order),
        "next_sent": lead("posted_at", order),
    }
    prev_version = F.col("before")
    next_posted_at = F.col("next_sent")
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(prev_version[name]), name)
        for name in COMPARED_FIELDS
    ]
    return with_ordered_windows(versions, ["txn_id"], window_functions).withColumns(
        {
            "version_no": F.col("version_no").cast("int"),
            "valid_to": F.when(
                next_posted_at.isNotNull(), F.greatest(next_posted_at, "valid_from")
            ),
            "changed_fields": F.when(
                prev_version.isNotNull(), F.concat_ws(",", *changed_fields)
            ),
        }
    )
