"""Join a stream of audit reviews to a stream of recently posted journal lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.running import run_concurrently
from ledgerloom.streaming.job import StreamJob

# Parquet predicate pushdown does not support timestamp_ntz, so add date columns for data skipping.
_DATE_FIELDS = "day date, month_start date"
_LINE_SCHEMA = (
    "txn_id bigint, entity_id bigint, account_code string, debit decimal(18,2), "
    f"credit decimal(18,2), posted_at timestamp_ntz, {_DATE_FIELDS}"
)
_REVIEW_SCHEMA = f"review_id bigint, txn_id bigint, reviewed_at timestamp_ntz, is_error boolean, {_DATE_FIELDS}"
_MATCH_SCHEMA = (
    "review_id bigint, txn_id bigint, entity_id bigint, account_code string, debit decimal(18,2), "
    "credit decimal(18,2), is_error boolean, lag_hours int"
)


class ReviewMatchStream(StreamJob):
    """Appends each review made within ``horizon`` after its line was posted to ``matches``.

    Either side can arrive first or arbitrarily late. A stream-stream join could only support that
    without a watermark, keeping the entire ledger in executor state. Instead, both sides are stored
    in Parquet tables partitioned by month and sorted by day. Each batch uses partition pruning and
    data skipping to avoid reading months and days that cannot match its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        horizon: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, output_dir)
        self.horizon = horizon
        self.lines = self.table(
            "lines", _LINE_SCHEMA, partition_by=["month_start"], sort_by=["day"]
        )
        self.reviews = self.table(
            "reviews", _REVIEW_SCHEMA, partition_by=["month_start"], sort_by=["day"]
        )
        self.matches = self.table("matches", _MATCH_SCHEMA)

    def transform(self, lines: DataFrame, reviews: DataFrame) -> DataFrame:
        day = F.coalesce("posted_at", "reviewed_at").cast("date")
        return (
            lines.unionByName(reviews, allowMissingColumns=True)
            .withColumns({"day": day, "month_start": F.trunc(day, "month")})
            .select(*dict.fromkeys(self.lines.schema.names + self.reviews.schema.names))
        )

    def store(self, batch: DataFrame, increment: int) -> None:
        is_review = F.col("review_id").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self.lines.write(batch.filter(~is_review), increment),
            lambda: self.reviews.write(batch.filter(is_review), increment),
        )
        lines = self.lines.increment(increment)
        reviews = self.reviews.increment(increment)
        matches = self._match(lines, reviews)
        if increment > 1:
            days = -(-self.horizon // timedelta(days=1))
            line_filter = _within_days_of(reviews, -days)
            review_filter = _within_days_of(lines, days)
            prior_lines = self.lines.history(before=increment).filter(line_filter)
            prior_reviews = self.reviews.history(before=increment).filter(review_filter)
            matches = matches.union(self._match(prior_lines, reviews))
            matches = matches.union(self._match(lines, prior_reviews))
        self.matches.write(matches, increment)

    def result(self) -> DataFrame:
        return self.matches.history()

    def _match(self, lines: DataFrame, reviews: DataFrame) -> DataFrame:
        lag = F.col("reviewed_at") - F.col("posted_at")
        lag_hours = F.call_function("div", lag, F.lit(timedelta(hours=1)))
        return (
            reviews.join(lines, "txn_id")
            .filter(lag.between(F.lit(timedelta(0)), F.lit(self.horizon)))
            .withColumn("lag_hours", lag_hours.cast("int"))
            .select(*self.matches.schema.names)
        )


def _within_days_of(df: DataFrame, days: int) -> Column:
    """Build a predicate for dates up to ``days`` after any ``day`` in ``df`` (before, if negative).

    Uses an IN list, not a range, so one very late row does not force a scan of every month since.
    """
    expanded_day = F.explode(F.sequence("day", F.date_add("day", days)))
    dates_df = df.select("day").distinct().select(expanded_day).distinct()
    dates = sorted(day for (day,) in dates_df.collect())
    months = sorted({day.replace(day=1) for day in dates})
    return F.col("month_start").isin(months) & F.col("day").isin(dates)
