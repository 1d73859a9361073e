"""Running totals over a stream of journal lines.

Both jobs are streaming aggregations without a watermark, since lines can arrive months late.
State holds one row per output row, regardless of input volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.lines import month_status, debit_credit_totals
from ledgerloom.functions.money import totals
from ledgerloom.functions.periods import ENTITY_KEYS, ENTITY_PERIOD_KEYS
from ledgerloom.operators.balances import monthly_rollup
from ledgerloom.streaming.job import StreamJob

_SUMMARY_SCHEMA = (
    "entity_id bigint, year int, month string, line_count bigint, total_debit decimal(18,2), "
    "total_credit decimal(18,2), net_profit_loss decimal(18,2), month_status string, "
    "last_posted_at timestamp_ntz"
)
_ACTIVITY_SCHEMA = (
    "voucher_type string, transaction_count bigint, total_debit decimal(18,2), "
    "total_credit decimal(18,2)"
)
_DAILY_KEY = ["txn_date", "voucher_type"]
_WINDOW_KEY = ["window_start", "voucher_type"]


class MonthlySummaryStream(StreamJob):
    """Maintains monthly profit and loss per entity in the ``summary`` table."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = self.table("summary", _SUMMARY_SCHEMA, ENTITY_PERIOD_KEYS)

    def transform(self, lines: DataFrame) -> DataFrame:
        monthly_df = monthly_rollup(
            lines, ENTITY_KEYS, F.max("posted_at").alias("last_posted_at")
        )
        return monthly_df.withColumn("month_status", month_status("net_profit_loss"))

    def store(self, batch: DataFrame, increment: int) -> None:
        self.summary.write(batch, increment)

    def result(self) -> DataFrame:
        return self.summary.current()


class VoucherActivityStream(StreamJob):
    """Maintains sliding-window counts and totals per voucher type in the ``activity`` table.

    Windows slide by one day. Lines are pre-aggregated into ``daily``, and windows containing an
    updated day are recomputed from it, so each line is aggregated once rather than once per window.
    """

    def __init__(self, spark: SparkSession, output_dir: str, days: int = 7):
        super().__init__(spark, output_dir)
        self.days = days
        self.daily = self.table(
            "daily", f"txn_date date, {_ACTIVITY_SCHEMA}", _DAILY_KEY
        )
        self.activity = self.table(
            "activity", f"window_start date, {_ACTIVITY_SCHEMA}", _WINDOW_KEY
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.groupBy(_DAILY_KEY).agg(
            F.count("*").alias("transaction_count"), *debit_credit_totals()
        )

    def store(self, batch: DataFrame, increment: int) -> None:
        self.daily.write(batch, increment)
        window_start = F.explode(
            F.sequence(F.date_sub("txn_date", self.days - 1), "txn_date")
        )
        affected_windows = self.daily.increment(increment).withColumn(
            "window_start", window_start
        )
        window_totals = (
            self.daily.current()
            .withColumn("window_start", window_start)
            .join(affected_windows, _WINDOW_KEY, "left_semi")
            .groupBy(_WINDOW_KEY)
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                *totals("total_debit", "total_credit"),
            )
        )
        self.activity.write(window_totals, increment)

    def result(self) -> DataFrame:
        return self.activity.current()
