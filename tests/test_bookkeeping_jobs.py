"""Test ledger cleaning, year-end close and the audit trail against hand-calculated results."""

from unittest.mock import patch

import pytest

from ledgerloom.operators.management import build_income_statement
from ledgerloom.plans import clean_ledger, year_end_close
from ledgerloom.plans.audit_trail import journal_audit_trail
from ledgerloom.plans.clean_ledger import build_clean_ledger
from ledgerloom.plans.ledger_store import merge_journal_corrections
from ledgerloom.plans.running import ControlFailure
from ledgerloom.plans.year_end_close import close_financial_years
from ledgerloom.sources.publication import UnfinishedOutputError
from ledgerloom.sources.tables import read_books, read_table
from tests.support import (
    CHART,
    collect_rows,
    table,
    collect_values,
    writes_to,
)


@pytest.fixture
def chart(spark):
    return table(spark, "accounts", CHART)


def test_cleaning_repairs_or_quarantines_lines_and_is_idempotent(
    spark, chart, tmp_path
):
    lines = [
        dict(debit=5, month="Month_2"),
        dict(
            debit=5,
            month="\xa0jAN",
            txn_type="DR ",
            account_code="5001 ",
            account_name="COGS",
        ),
        dict(debit=5, credit=None, description=" ENTRY "),
        dict(debit=None, credit=2, txn_type="Credit"),
        dict(debit=7, account_code="9999", month="Sept", txn_type="D"),
        dict(debit=8, txn_type="D"),
    ]
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    build_clean_ledger(
        table(spark, "journal_lines", [dict(txn_id=9, year=1999)]), chart, first_dir
    )
    outcomes = build_clean_ledger(
        table(spark, "journal_lines", lines), chart, first_dir
    )
    assert collect_rows(outcomes, order=["txn_id"]) == [
        (1, "bad_month", None, *[None] * 6),
        (2, "repaired", None, "January", "Debit", "5001", "Cost of Goods Sold", 5, 0),
        (3, "duplicate", 2, *[None] * 6),
        (4, "clean", None, "January", "Credit", "5001", "Cost of Goods Sold", None, 2),
        (5, "unknown_account", None, *[None] * 6),
        (6, "bad_side", None, *[None] * 6),
    ]
    quarantine = spark.read.parquet(f"{first_dir}/quarantine.parquet").filter(
        "txn_id = 5"
    )
    assert collect_rows(quarantine, "month", "txn_type", "reason") == [
        ("Sept", "D", "unknown_account")
    ]
    assert sorted(
        collect_rows(spark.read.parquet(f"{first_dir}/control_totals.parquet"))
    ) == [
        ("ledger", 2, 5, 2),
        ("quarantine", 4, 25, 0),
        ("source", 6, 30, 2),
    ]

    accounts, journal, summary = read_books(spark, first_dir)
    assert collect_rows(summary, "month", "closing_balance") == [("January", 499_997)]
    assert (
        collect_values(build_clean_ledger(journal, accounts, second_dir), "outcome")
        == ["clean"] * 2
    )


def test_clean_ledger_write_plan_has_no_sort(spark, chart, tmp_path):
    lines = table(
        spark, "journal_lines", [dict(year=2020 + n % 3, debit=n % 8) for n in range(9)]
    )
    with writes_to(spark, tmp_path / "transactions.parquet") as plans:
        outcomes = build_clean_ledger(lines, chart, str(tmp_path))
    assert [nodes & {"Sort"} for nodes in plans] == [set()]
    assert collect_values(outcomes, "outcome", order=["txn_id"]) == ["clean"] * 8 + [
        "duplicate"
    ]


def test_clean_ledger_with_missing_line_is_not_published(spark, chart, folder):
    lines = table(spark, "journal_lines", [dict(debit=1), dict(debit=2)])
    incomplete = clean_ledger.sort_out_lines(lines.filter("txn_id = 1"), chart)
    with patch.object(clean_ledger, "sort_out_lines", return_value=incomplete):
        pytest.raises(ControlFailure, build_clean_ledger, lines, chart, folder)
    pytest.raises(UnfinishedOutputError, read_books, spark, folder)


def test_unbalanced_year_end_close_raises_control_failure(spark, chart, folder):
    build_entries = year_end_close.closing_entries
    lines = table(spark, "journal_lines", [dict(debit=1)])
    with patch.object(
        year_end_close,
        "closing_entries",
        lambda *args: build_entries(*args).filter("debit = 0"),
    ):
        with pytest.raises(ControlFailure, match="'unbalanced_years': 1"):
            close_financial_years(lines, chart, folder)
