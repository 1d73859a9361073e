"""Alert on debits that are unusually high compared with the account's prior debits."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    from_cents,
    mean_of_cents,
    multiple_of_mean,
    to_cents,
)
from ledgerloom.operators.anomalies import ANOMALY_FACTOR
from ledgerloom.operators.windows import running_sum, with_ordered_windows
from ledgerloom.streaming.job import StreamJob, cached

_ACCOUNT_KEY = ["entity_id", "account_code"]
_HISTORY_SCHEMA = (
    "entity_id bigint, account_code string, last_id bigint, lines bigint, cents bigint"
)
_ALERT_SCHEMA = (
    "txn_id bigint, entity_id bigint, account_code string, debit decimal(18,2), "
    "prior_lines bigint, prior_avg_debit decimal(18,2)"
)


class PostingAlertStream(StreamJob):
    """Appends a debit to ``alerts`` if it exceeds ``factor`` times the account's prior mean debit.

    Each account's lines must arrive in ``txn_id`` order across batches, or the job fails; order
    within a batch does not matter. State is one row per account in the ``histories`` table. This
    lets a skewed account be split across tasks, whereas a stateful function would use only one.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, factor: Decimal = ANOMALY_FACTOR
    ):
        super().__init__(spark, output_dir)
        self.factor = factor
        self.alerts = self.table("alerts", _ALERT_SCHEMA)
        self.histories = self.table("histories", _HISTORY_SCHEMA, _ACCOUNT_KEY)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.filter(F.col("debit") > 0).select(
            "txn_id",
            *_ACCOUNT_KEY,
            F.lit(1).alias("lines"),
            to_cents("debit").alias("cents"),
        )

    def store(self, batch: DataFrame, increment: int) -> None:
        with cached(batch) as debits:
            # State rows have a null txn_id, so they sort before the account's new lines.
            prior_state = self.histories.lookup(debits, before=increment)
            entries = debits.unionByName(prior_state, allowMissingColumns=True)
            self.histories.write(_update_account_histories(entries), increment)
            self.alerts.write(self._alerts(entries), increment)

    def result(self) -> DataFrame:
        return self.alerts.history()

    def _alerts(self, entries: DataFrame) -> DataFrame:
        running_totals = {
            f"{name}_so_far": running_sum(name, ["txn_id"])
            for name in ("lines", "cents")
        }
        prior_lines = F.col("lines_so_far") - F.col("lines")
        prior_cents = F.col("cents_so_far") - F.col("cents")
        return (
            with_ordered_windows(entries, _ACCOUNT_KEY, running_totals)
            .filter(
                F.col("cents") > multiple_of_mean(self.factor, prior_cents, prior_lines)
            )
            .select(
                "txn_id",
                *_ACCOUNT_KEY,
                from_cents("cents").alias("debit"),
                prior_lines.alias("prior_lines"),
                mean_of_cents(prior_cents, prior_lines).alias("prior_avg_debit"),
            )
        )


def _update_account_histories(entries: DataFrame) -> DataFrame:
    min_new_id = F.min("txn_id")
    last_seen_id = F.max("last_id")
    out_of_order_error = F.raise_error(
        F.format_string("Line %d arrived after line %d", min_new_id, last_seen_id)
    )
    return entries.groupBy(*_ACCOUNT_KEY).agg(
        F.when(min_new_id <= last_seen_id, out_of_order_error)
        .otherwise(F.max("txn_id"))
        .alias("last_id"),
        F.sum("lines").alias("lines"),
        F.sum("cents").alias("cents"),
    )
