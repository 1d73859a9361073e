"""Test statement job outputs using synthetic documents, some intentionally malformed."""

import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from ledgerloom.operators.statements import flatten_statements, parse_statements
from ledgerloom.plans import statement_jobs
from ledgerloom.sources.publication import UnfinishedOutputError
from ledgerloom.sources.statement_files import read_statements
from ledgerloom.sources.tables import read_books, read_table
from ledgerloom.sources.workbooks import export_workbooks, save_workbooks
from tests.support import (
    CHART,
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    make_statement_xml,
    table,
)

HEADERS = ("Month", "Debit Amount", "Credit Amount", "Closing Balance")


def read_workbook_cells(path):
    """Read a workbook's cells, resolving OOXML relationships as a spreadsheet application would."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (sheet,) = parts[parts["_rels/.rels"][0].get("Target")].iterfind(".//{*}sheet")
    (relationship,) = parts["xl/_rels/workbook.xml.rels"]
    assert relationship.get("Id") in sheet.attrib.values()
    declared_parts = {
        override.get("PartName") for override in parts["[Content_Types].xml"]
    }
    assert f"/xl/{relationship.get('Target')}" in declared_parts
    rows = parts[f"xl/{relationship.get('Target')}"].findall(".//{*}row")
    for row_number, row in enumerate(rows, 1):
        assert [cell.get("r") for cell in row] == [
            f"{letter}{row_number}" for letter in "ABCD"
        ]
    return [
        tuple(
            (str if cell.get("t") else Decimal)("".join(cell.itertext()))
            for cell in row
        )
        for row in rows
    ]


def read_workbooks_by_id(folder):
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        int(path.name.removesuffix(".xlsx")): read_workbook_cells(path)
        for path in files
    }


def list_current_workbooks(folder):
    """Read all workbooks in the directory referenced by the job's workbook index."""
    (current_dir,) = set(
        pq.read_table(f"{folder}/workbook_index.parquet")["folder"].to_pylist()
    )
    return read_workbooks_by_id(Path(folder, current_dir))


def read_quarantined_rows(spark, folder, *columns):
    quarantine_df = spark.read.parquet(f"{folder}/quarantine.parquet")
    return collect_rows(
        quarantine_df, "statement_id", "reason", *columns, order=["statement_id"]
    )


def test_returned_rows_match_saved_workbooks(spark, sample_data, folder):
    exports_df = read_statements(spark, f"{sample_data}/sf0.001")
    rows = statement_jobs.convert_statements_to_workbooks(exports_df, folder).collect()
    sheets = list_current_workbooks(folder)
    assert {sheet[0] for sheet in sheets.values()} == {HEADERS}
    sheet_rows = [
        (key, *pair)
        for key, sheet in sheets.items()
        for pair in enumerate(sheet[1:], 1)
    ]
    assert_same_rows(rows, [(key, position, *row) for key, position, row in sheet_rows])


def test_rerun_replaces_workbooks_and_quarantines_invalid_documents(spark, tmp_path):
    folder = str(tmp_path / "für later")
    for label in ("first", "&lt;R&amp;D&gt; 商会"):
        documents = [make_statement_xml((label, 1, "", -3)), None, "<x", "<x/>"]
        exports_df = table(
            spark, "statement_exports", [dict(xml_text=xml) for xml in documents]
        )
        statement_jobs.convert_statements_to_workbooks(exports_df, folder)
    assert list_current_workbooks(folder) == {
        1: [HEADERS, ("<R&D> 商会", 1, 0, -3), ("Total", 1, 0, -3)]
    }
    assert read_quarantined_rows(spark, folder) == [
        (2, "missing"),
        (3, "malformed"),
        (4, "empty"),
    ]
    index_df = spark.read.parquet(f"{folder}/workbook_index.parquet")
    assert collect_rows(index_df.drop("folder")) == [(1, 2, "01/1.xlsx")]


def test_current_workbooks_exclude_deleted_and_malformed_statements(spark, folder):
    valid_xml = make_statement_xml(("May", 1, 2, 3))
    for documents in ([valid_xml, valid_xml, valid_xml], [valid_xml, "<broken"]):
        exports_df = table(
            spark, "statement_exports", [dict(xml_text=xml) for xml in documents]
        )
        statement_jobs.convert_statements_to_workbooks(exports_df, folder)
    assert list(list_current_workbooks(folder)) == [1]
    assert read_quarantined_rows(spark, folder) == [(2, "malformed")]


def test_workbook_writes_are_idempotent_on_task_retry(spark, folder):
    def fail_first_attempt(batches):
        saved_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        yield from saved_batches

    exports_df = table(
        spark,
        "statement_exports",
        [dict(xml_text=make_statement_xml(("May", 1, 2, 3)))] * 5,
    )
    workbooks_df = export_workbooks(flatten_statements(parse_statements(exports_df)))
    index_df = save_workbooks(workbooks_df, f"{folder}/workbooks")
    assert index_df.mapInArrow(fail_first_attempt, index_df.schema).count() == 5
    assert read_workbooks_by_id(folder) == dict.fromkeys(
        range(1, 6), [HEADERS, ("May", 1, 2, 3)]
    )


def test_statements_to_reports_produces_summary_report_and_workbooks(spark, folder):
    documents = [
        make_statement_xml(("December", 9, 9, 9)),
        make_statement_xml(
            ("December", 5, 5, 100), ("Dec", 0, 0, 50), ("January", 7, 2, 45)
        ),
        "<cut",
    ]
    all_accounts_rows = [dict(xml_text=xml, account_code="ALL") for xml in documents]
    single_account_row = dict(
        xml_text=make_statement_xml(("December", 1, 1, 1)), account_code="4001"
    )
    exports_df = table(
        spark, "statement_exports", [*all_accounts_rows, single_account_row]
    )
    report_df = statement_jobs.statements_to_reports(exports_df, folder)
    assert collect_rows(report_df, order=["year"]) == [
        (1, 2023, "December", 2, 5, 5, 0, 100, "Profitable", True, None),
        (1, 2024, "January", 2, 2, 7, -5, 45, "Loss", False, True),
    ]
    summary_df = read_table(spark, folder, "monthly_summary")
    assert collect_rows(summary_df, "summary_id", "year", order=["year"]) == [
        (1, 2023),
        (2, 2024),
    ]
    assert list(list_current_workbooks(folder)) == [2]
    assert read_quarantined_rows(spark, folder, "month") == [
        (2, "undatable_period", "Dec"),
        (3, "malformed", None),
    ]


def test_latest_statement_produces_up_to_two_journal_lines_per_month(spark, folder):
    exports_df = table(
        spark,
        "statement_exports",
        [
            dict(
                xml_text=make_statement_xml(("January", 1, 1, 0), ("April", "", -4, 0))
            ),
            dict(
                xml_text=make_statement_xml(
                    ("January", "", "", 0), ("February", 2, 3, 0)
                )
            ),
            dict(xml_text=make_statement_xml(("May", 1, 1, 0)), account_code="ALL"),
            dict(xml_text=make_statement_xml(("May", 1, 1, 0)), start_year=None),
        ],
    )
    for _ in range(2):
        statement_jobs.statements_to_journal(
            exports_df, table(spark, "accounts", CHART), folder
        )
    journal_df = read_table(spark, folder, "transactions")
    assert collect_rows(
        journal_df, "txn_id", "txn_date", "debit", "credit", order=["txn_id"]
    ) == [
        (1, date(2023, 2, 28), 0, 3),
        (2, date(2023, 2, 28), 2, 0),
        (3, date(2023, 4, 30), 0, -4),
    ]
    assert read_quarantined_rows(spark, folder) == [
        (3, "unknown_account"),
        (4, "undatable_period"),
    ]


def test_xml_to_report_pack_end_to_end_with_crash_recovery(spark, tmp_path, folder):
    files = {
        "1.xml": make_statement_xml(("November", 1, 1, 1)),
        "2.xml": make_statement_xml(
            ("November", 40, 100, 560), ("December", 70, 50, 540), ("Dec", 0, 0, 0)
        ),
        "3.xml": "<cut",
        "account_code=1002/4.xml": make_statement_xml(
            ("December", 30, 5, 25), ("January", 8, "", 33)
        ),
        "account_code=2001/5.xml": make_statement_xml(("December", "", 10, 10)),
        "account_code=9999/6.xml": make_statement_xml(("December", 1, 1, 0)),
        "7.xml": "",
    }
    for name, xml in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            xml.encode("utf-16" if name == "2.xml" else "utf-8")
        )

    def run_job():
        exports_df = read_statements(spark, str(tmp_path / "in"), start_year=2023)
        accounts_df = table(spark, "accounts", CHART)
        return statement_jobs.statements_to_report_pack(exports_df, accounts_df, folder)

    with patch.object(statement_jobs, "publish_reports", side_effect=SimulatedCrash):
        pytest.raises(SimulatedCrash, run_job)
    pytest.raises(UnfinishedOutputError, read_books, spark, folder)

    # 2023 has 20 report rows: 2 each in 5 monthly reports and reports 3 and 15, 1 each in 6 others.
    assert collect_rows(run_job(), order=["year"]) == [
        (
            1,
            2023,
            3,
            2,
            20,
            150,
            110,
            40,
            26.67,
            20,
            60,
            -20,
            560,
            25,
            10,
            2.5,
            "PROFITABLE YEAR",
        ),
        (1, 2024, 1, 0, 6, *[None] * 12),
    ]
    assert [df.count() for df in read_books(spark, folder)] == [len(CHART), 4, 2]
    assert len(list(Path(folder, "reports").glob("*.parquet/_SUCCESS"))) == 16
    assert Path(folder, "reports", "_STATUS").read_text() == "finished\n"
    assert sorted(list_current_workbooks(folder)) == [2, 4, 5]
    assert read_quarantined_rows(spark, folder) == [
        (2, "undatable_period"),
        (3, "malformed"),
        (6, "unknown_account"),
        (7, "malformed"),
    ]
    trial_balance_df = spark.read.parquet(f"{folder}/trial_balance.parquet")
    assert collect_rows(trial_balance_df, "month", "gap", order=["year"]) == [
        ("December", 15),
        ("January", 8),
    ]
    reconciliation_df = spark.read.parquet(f"{folder}/reconciliation.parquet").filter(
        "presence = 'both'"
    )
    assert collect_rows(reconciliation_df, "month", "balance_ok", "ledger_ok") == [
        ("December", True, False)
    ]
