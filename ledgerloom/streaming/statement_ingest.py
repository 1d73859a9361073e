"""Ingest XML statement exports as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.frames import get_column_bounds
from ledgerloom.operators.statements import (
    VERSION_KEY,
    flatten_statements,
    is_usable,
    parse_statements,
    statement_totals,
)
from ledgerloom.plans.running import run_concurrently
from ledgerloom.plans.statement_jobs import get_unusable_documents
from ledgerloom.sources.schemas import STATEMENT_EXPORTS
from ledgerloom.sources.statement_files import read_zero_byte_statements
from ledgerloom.sources.tables import ensure_parallelism
from ledgerloom.streaming.job import StreamJob, cached

_STATEMENT_FIELDS = (
    "entity_id bigint, account_code string, start_year int, statement_id bigint"
)
_PERIOD_SCHEMA = (
    f"{_STATEMENT_FIELDS}, period_pos int, month string, debit_amount decimal(18,2), "
    "credit_amount decimal(18,2), closing_balance decimal(18,2), source_file string"
)
_QUARANTINE_SCHEMA = f"{_STATEMENT_FIELDS}, reason string, source_file string"
_TOTALS_SCHEMA = (
    f"{_STATEMENT_FIELDS}, versions bigint, period_rows int, total_debit decimal(18,2), "
    "total_credit decimal(18,2), closing_balance decimal(18,2)"
)
_LATEST_VERSION_COLUMNS = (
    "statement_id",
    "period_rows",
    "total_debit",
    "total_credit",
    "closing_balance",
)


class StatementIngestStream(StreamJob):
    """Appends every document to ``periods`` or ``quarantine``, and upserts ``totals``.

    Totals reflect the latest usable version of each statement, regardless of arrival order.
    If XML files share a ``statement_id``, the first usable file is kept and later ones are
    quarantined as ``duplicate_number``. Zero-byte files are quarantined as ``malformed``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.periods = self.table("periods", _PERIOD_SCHEMA)
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)
        self.totals = self.table("totals", _TOTALS_SCHEMA, VERSION_KEY)
        self._empty_files: DataFrame | None = None

    def transform(self, exports: DataFrame) -> DataFrame:
        self._empty_files = read_zero_byte_statements(exports)
        if "source_file" not in exports.columns:
            exports = exports.withColumn("source_file", F.lit(None).cast("string"))
        return exports.select(*STATEMENT_EXPORTS.columns, "source_file")

    def store(self, batch: DataFrame, increment: int) -> None:
        with cached(
            parse_statements(ensure_parallelism(batch, "statement_id"))
        ) as documents:
            rejected_df = get_unusable_documents(documents)
            if self._empty_files is not None:
                documents = self._with_clashes_marked(documents, increment)
                rejected_df = get_unusable_documents(documents).union(
                    self._new_empty_files(increment)
                )
            self.periods.write(
                flatten_statements(documents.filter(is_usable())), increment
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.write(rejected_df, increment),
                lambda: self.totals.write(self._updated_totals(increment), increment),
            )

    def result(self) -> DataFrame:
        return self.totals.current()

    def _with_clashes_marked(self, documents: DataFrame, increment: int) -> DataFrame:
        usable_df = documents.filter(is_usable())
        in_range = F.col("statement_id").between(
            *get_column_bounds(usable_df, "statement_id")
        )
        existing_df = self.periods.history(before=increment).filter(
            in_range & (F.col("period_pos") == 1)
        )
        first_file = F.min_by("source_file", F.struct("received_at", "source_file"))
        first_file_per_id = usable_df.groupBy("statement_id").agg(
            first_file.alias("owner")
        )
        is_duplicate = is_usable() & ~F.col("owner").eqNullSafe(F.col("source_file"))
        return (
            documents.join(
                first_file_per_id.join(existing_df, "statement_id", "left_anti"),
                "statement_id",
                "left",
            )
            .withColumn(
                "status",
                F.when(is_duplicate, "duplicate_number").otherwise(F.col("status")),
            )
            .drop("owner")
        )

    def _new_empty_files(self, increment: int) -> DataFrame:
        quarantined_df = self.quarantine.history(before=increment)
        new_files = self._empty_files.join(quarantined_df, "source_file", "left_anti")
        return get_unusable_documents(parse_statements(new_files))

    def _updated_totals(self, increment: int) -> DataFrame:
        batch_totals = (
            statement_totals(self.periods.increment(increment), keep=VERSION_KEY)
            .withColumnsRenamed(
                {"debit_amount": "total_debit", "credit_amount": "total_credit"}
            )
            .withColumn("versions", F.lit(1))
        )
        return (
            batch_totals.unionByName(self.totals.lookup(batch_totals, before=increment))
            .groupBy(*VERSION_KEY)
            .agg(
                F.sum("versions").alias("versions"),
                *(
                    F.max_by(name, "statement_id").alias(name)
                    for name in _LATEST_VERSION_COLUMNS
                ),
            )
        )
