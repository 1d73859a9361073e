"""Table definitions: schemas, unique keys, column defaults and partitioning."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloom.functions.money import MONEY

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# Monthly figures submitted by management.
MEASURES = (
    "sales",
    "services",
    "cogs",
    "salaries",
    "rent",
    "marketing",
    "depreciation",
    "interest",
    "misc",
)

# Defaults for columns missing from a source. A ledger without entity IDs is treated as one entity.
COLUMN_DEFAULTS = {"entity_id": 1, "debit": 0, "credit": 0}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique keys and partition columns."""

    fields: tuple[StructField, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _nullable_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type)


ACCOUNTS = TableSpec(
    (
        _required_field("account_id", ID),
        _required_field("account_code", TEXT),
        _required_field("account_name", TEXT),
        _required_field("account_type", TEXT),
        _required_field("category", TEXT),
    ),
    unique_keys=(("account_id",), ("account_code",)),
)

POSTING_RULES = TableSpec(
    (
        _required_field("measure_name", TEXT),
        _required_field("account_code", TEXT),
        _required_field("txn_type", TEXT),
        _required_field("day_offset", INT),
        _required_field("description", TEXT),
        _required_field("voucher_type", TEXT),
    ),
    unique_keys=(("measure_name",),),
)

ENTITIES = TableSpec(
    (
        _required_field("entity_id", ID),
        _required_field("entity_name", TEXT),
        _nullable_field("parent_entity_id", ID),
        _nullable_field("industry", TEXT),
    ),
    unique_keys=(("entity_id",),),
)

JOURNAL = TableSpec(
    (
        _required_field("txn_id", ID),
        _required_field("entity_id", ID),
        _required_field("txn_date", DATE),
        _required_field("month", TEXT),
        _required_field("year", INT),
        _required_field("account_code", TEXT),
        _required_field("account_name", TEXT),
        _required_field("txn_type", TEXT),
        _nullable_field("debit", MONEY),
        _nullable_field("credit", MONEY),
        _nullable_field("description", TEXT),
        _required_field("voucher_type", TEXT),
        _nullable_field("posted_at", TIME),
    ),
    unique_keys=(("txn_id",),),
    partition_by=("year",),
)

JOURNAL_FEED = TableSpec(
    (
        _required_field("feed_id", ID),
        _required_field("sent_at", TIME),
        _required_field("entity_id", ID),
        _nullable_field("txn_id", ID),
        _nullable_field("txn_date", TEXT),
        _nullable_field("month", TEXT),
        _nullable_field("year", TEXT),
        _nullable_field("account_code", TEXT),
        _nullable_field("account_name", TEXT),
        _nullable_field("txn_type", TEXT),
        _nullable_field("debit", TEXT),
        _nullable_field("credit", TEXT),
        _nullable_field("description", TEXT),
        _nullable_field("voucher_type", TEXT),
    )
)

MONTHLY_SUMMARY = TableSpec(
    (
        _required_field("summary_id", ID),
        _required_field("entity_id", ID),
        _required_field("month", TEXT),
        _required_field("year", INT),
        _required_field("total_debit", MONEY),
        _required_field("total_credit", MONEY),
        _required_field("closing_balance", MONEY),
        _required_field("net_profit_loss", MONEY),
    ),
    unique_keys=(("entity_id", "summary_id"),),
)

MONTHLY_MEASURES = TableSpec(
    (
        _required_field("submission_id", ID),
        _required_field("entity_id", ID),
        _required_field("base_date", DATE),
        _required_field("submitted_at", TIME),
        *(_nullable_field(measure, MONEY) for measure in MEASURES),
    )
)

STATEMENT_EXPORTS = TableSpec(
    (
        _required_field("statement_id", ID),
        _required_field("entity_id", ID),
        _required_field("account_code", TEXT),
        _required_field("start_year", INT),
        _required_field("received_at", TIME),
        _nullable_field("xml_text", TEXT),
    ),
    unique_keys=(("statement_id",),),
)

AUDIT_REVIEWS = TableSpec(
    (
        _required_field("review_id", ID),
        _required_field("txn_id", ID),
        _required_field("reviewed_at", TIME),
        _nullable_field("is_error", BooleanType()),
    ),
    unique_keys=(("review_id",),),
)

# The journal is named journal_lines in source systems and transactions in a ledger database.
TABLES = {
    "accounts": ACCOUNTS,
    "posting_rules": POSTING_RULES,
    "entities": ENTITIES,
    "journal_lines": JOURNAL,
    "transactions": JOURNAL,
    "journal_feed": JOURNAL_FEED,
    "monthly_summary": MONTHLY_SUMMARY,
    "monthly_measures": MONTHLY_MEASURES,
    "statement_exports": STATEMENT_EXPORTS,
    "audit_reviews": AUDIT_REVIEWS,
}
