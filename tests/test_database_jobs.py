"""Test building and loading a ledger database and publishing its reports."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from ledgerloom.functions.periods import MONTHS
from ledgerloom.plans import database
from ledgerloom.plans.report_pack import run_report_pack, short_reports
from ledgerloom.sources.publication import UnfinishedOutputError, require_finished
from ledgerloom.sources.tables import Books, read_books
from tests.support import (
    CHART,
    RULES,
    SimulatedCrash,
    collect_rows,
    settings,
    table,
    collect_values,
)

MEASURES = [
    dict(base_date=date(2024, 2, 1), sales=999),
    dict(base_date=date(2024, 2, 9), sales="0.10"),
    dict(base_date=date(2023, 2, 1), sales=1000, services=200, cogs=500, salaries=-50),
]


def create_input_dfs(spark, measures=MEASURES, rules=RULES):
    rows_by_table = {
        "monthly_measures": measures,
        "posting_rules": rules,
        "accounts": CHART,
    }
    return [table(spark, name, rows_by_table[name]) for name in rows_by_table]


def create_books(spark, lines, summary=({},), chart=CHART):
    return Books(
        *(table(spark, *pair) for pair in zip(Books._fields, (chart, lines, summary)))
    )


def read_parquet_rows(folder, name):
    files = sorted(Path(folder, f"{name}.parquet").glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_build_and_report_rebuilds_database_and_publishes_short_reports(spark, folder):
    database.build_ledger_database(
        *create_input_dfs(spark, [dict(base_date=date(2019, 1, 1))]), folder
    )
    scorecard = database.build_and_report(
        *create_input_dfs(spark), folder, opening=Decimal(100)
    )
    assert collect_rows(scorecard, order=["year"]) == [
        (1, 2023, 1580, 750, 830, 52.53, 930, "PROFITABLE YEAR"),
        (1, 2024, 0.12, 0.03, 0.09, 75, 930.09, "PROFITABLE YEAR"),
    ]

    _, journal, summary = read_books(spark, folder)
    assert collect_values(
        journal, "txn_id", order=["txn_date", "account_code"]
    ) == list(range(1, 15))
    tax_lines = journal.filter("account_code = '2003'")
    assert collect_rows(tax_lines, "month", "txn_date", "credit", order=["year"]) == [
        ("February", date(2023, 3, 1), 180),
        ("February", date(2024, 2, 29), 0.02),
    ]
    assert collect_values(summary, "summary_id", order=["year"]) == [1, 2]
    counts = {
        row["table_name"]: row["row_count"]
        for row in read_parquet_rows(folder, "row_counts")
    }
    assert counts == {"accounts": len(CHART), "transactions": 14, "monthly_summary": 2}

    reports_dir = Path(folder, "reports")
    assert len(list(reports_dir.glob("*.parquet/_SUCCESS"))) == 16
    assert (reports_dir / "high_debits.parquet").is_dir()
    assert "category" not in read_parquet_rows(reports_dir, "top_expense_accounts")[0]
    pivot_row = read_parquet_rows(reports_dir, "expense_pivot")[0]
    assert list(pivot_row)[3:] == ["salaries", "cogs", "marketing", "rent"]


def test_replacing_source_tables_invalidates_reports(spark, folder):
    reports_dir = f"{folder}/reports"
    database.build_and_report(*create_input_dfs(spark), folder)
    database.load_ledger_tables(create_books(spark, [{}]), folder, replace=False)
    require_finished(spark, reports_dir)

    database.build_ledger_database(*create_input_dfs(spark, MEASURES[:1]), folder)
    assert read_books(spark, folder).transactions.count() == 7
    with pytest.raises(UnfinishedOutputError, match="outdated"):
        require_finished(spark, reports_dir)


def test_short_reports_assign_unrecognized_months_to_q4(spark):
    summary = [dict(month="Jan", total_credit=4, net_profit_loss=1)]
    reports = short_reports(create_books(spark, [], summary))
    assert collect_rows(
        reports["quarterly_performance"](), "quarter", "margin_pct"
    ) == [("Q4", 25)]
    assert collect_values(reports["month_ranking"](), "tier") == ["High"]


def test_rule_with_unknown_account_code_fails_before_writing(spark, folder):
    rules = [dict(measure_name="rent", account_code="9999", day_offset=0)]
    with pytest.raises(SparkRuntimeException, match="Unknown account code '9999'"):
        database.build_ledger_database(*create_input_dfs(spark, rules=rules), folder)
    assert not Path(folder).exists()


def test_load_quarantines_unknown_codes_and_is_idempotent(spark, folder):
    source = create_books(
        spark, [dict(debit=5, credit=None), dict(account_code="5001 ", debit=7)]
    )
    expected = [
        ("accounts", len(CHART), 0, 0, 0),
        ("monthly_summary", 1, 0, 0, 0),
        ("transactions", 1, 1, 5, 0),
    ]
    other_source = create_books(spark, [{}] * 3, [{}] * 3)
    for books, replace in [(source, False), (source, True), (other_source, False)]:
        control_totals = database.load_ledger_tables(books, folder, replace)
        assert collect_rows(control_totals, order=["table_name"]) == expected
    assert collect_rows(read_books(spark, folder).transactions, "txn_id", "credit") == [
        (1, None)
    ]
    assert [row["txn_id"] for row in read_parquet_rows(folder, "quarantine")] == [2]


def test_rebuild_is_unreadable_until_complete_and_replaces_auxiliary_tables(
    spark, folder
):
    source = create_books(spark, [dict(debit=5), dict(account_code="9999")])
    database.load_ledger_tables(source, folder)
    with patch.object(database, "report", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        database.build_ledger_database(*create_input_dfs(spark), folder)
    with pytest.raises(UnfinishedOutputError):
        read_books(spark, folder)
    with pytest.raises(UnfinishedOutputError):
        database.load_ledger_tables(source, folder, replace=False)

    database.build_ledger_database(*create_input_dfs(spark), folder)
    assert read_books(spark, folder).transactions.count() == 14
    assert read_parquet_rows(folder, "quarantine") == []
    control_totals = {
        row["table_name"]: row for row in read_parquet_rows(folder, "control_totals")
    }
    assert [
        control_totals["transactions"][name]
        for name in ("loaded_rows", "rejected_rows")
    ] == [14, 0]


def test_single_company_load_casts_types_and_assigns_row_and_entity_ids(
    spark, tmp_path, folder
):
    summary_row = dict(
        year=2023, total_debit=0.1, total_credit=0.3, closing_balance=1.0
    )
    line = dict(
        CHART[0], month="May", year=2023, txn_type="Debit", voucher_type="Journal"
    )
    source_tables = {
        "accounts": CHART,
        "transactions": [dict(line, txn_date="2023-05-03", debit=0.1 + 0.2)],
        "monthly_summary": [
            dict(summary_row, month=name, net_profit_loss=0.2) for name in MONTHS
        ],
    }
    for name, rows in source_tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    database.load_ledger_tables(
        database.read_source_books(spark, str(tmp_path)), folder
    )
    _, journal, summary = read_books(spark, folder)
    assert collect_rows(
        journal, "txn_id", "entity_id", "txn_date", "debit", "credit"
    ) == [(1, 1, date(2023, 5, 3), 0.3, 0)]
    assert collect_rows(summary, "summary_id", "month", order=["summary_id"]) == [
        *enumerate(MONTHS, 1)
    ]


def test_load_validates_constraints_before_writing(spark, folder):
    source = create_books(
        spark, [dict(txn_id=4), dict(txn_id=4, month=None)], chart=CHART + CHART[:1]
    )
    with pytest.raises(database.ConstraintViolation) as exc_info:
        database.load_ledger_tables(source, folder)
    assert sorted(str(exc_info.value).split("; ")) == [
        "accounts: account_code 1002 is repeated",
        "transactions: month is null in 1 rows",
        "transactions: txn_id 4 is repeated",
    ]
    assert not Path(folder).exists()


def test_report_pack_is_written_sorted_and_overwritten_on_rerun(
    spark, sample_data, folder
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        run_report_pack(read_books(spark, f"{sample_data}/sf0.001"), folder)
    for name, sort_key in [
        ("month_ranking", lambda row: row["profit_rank"]),
        ("cumulative_profit", lambda row: row["summary_id"]),
        ("top_expense_accounts", lambda row: -row["total_expense"]),
        ("posting_anomalies", lambda row: row["txn_date"]),
    ]:
        keys = [
            (r["entity_id"], r["year"], sort_key(r))
            for r in read_parquet_rows(folder, name)
        ]
        assert len(keys) > 100 and keys == sorted(keys)

    manifest = collect_rows(run_report_pack(create_books(spark, [], [{}, {}]), folder))
    assert len(manifest) == 16
    assert manifest[1:3] == [
        (2, "profit_margins", 2, 1),
        (3, "account_type_breakdown", 0, 0),
    ]
    assert read_parquet_rows(folder, "posting_anomalies") == []
