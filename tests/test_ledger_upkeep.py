"""Test jobs that update stored tables: initial runs, reruns and recovery after interruption."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerloom.plans import summary_refresh
from ledgerloom.plans.ledger_store import load_journal_feed, merge_journal_corrections
from ledgerloom.plans.summary_refresh import LedgerRewrittenError, StoredSummary
from ledgerloom.sources.buckets import IDS_PER_RANGE
from ledgerloom.sources.tables import store_table
from tests.support import (
    CHART,
    write_table_file,
    collect_rows,
    scans_of,
    table,
)


@pytest.fixture
def ledger(spark):
    lines = table(spark, "journal_lines", [dict(debit=10), dict(debit=20)])
    return lines, table(spark, "accounts", CHART)


def test_upsert_scans_only_affected_buckets(spark, ledger, folder):
    ids = [
        range_index * IDS_PER_RANGE + n for range_index in range(10) for n in range(20)
    ]
    lines = table(spark, "journal_lines", [dict(txn_id=txn_id) for txn_id in ids])
    feed = table(
        spark, "journal_feed", [dict(txn_id=n, debit="5") for n in (3, ids[-1] + 1)]
    )
    with scans_of(spark, f"{folder}/ledger") as scan_row_counts:
        merged = merge_journal_corrections(feed, lines, ledger[1], folder)
    assert sum(scan_row_counts) == 2 * 20
    change_counts = merged.groupBy("change_kind").count()
    assert dict(collect_rows(change_counts)) == {
        "kept": 199,
        "updated": 1,
        "inserted": 1,
    }


def test_refresh_includes_late_arriving_files_regardless_of_posted_at(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(summary_refresh, "FILES_PER_STEP", 2)
    noon = datetime(2024, 1, 1, 12)
    root = str(tmp_path / "the bøoks")
    summary = StoredSummary(spark, folder, opening=Decimal(0))
    write_table_file(root, "journal_lines", [dict(debit=10, posted_at=noon)])
    summary.refresh(root, entered_before=datetime(2024, 2, 1))
    for debit, posted_at in [(5, noon), (7, noon.replace(hour=11)), (100, None)]:
        write_table_file(
            root, "journal_lines", [dict(debit=debit, posted_at=posted_at)]
        )

    with scans_of(spark, "journal_lines.parquet") as scan_row_counts:
        summary.refresh(root)
        summary.refresh(root)
    assert sum(scan_row_counts) == 3
    assert collect_rows(summary.current()) == [(1, 2023, "January", 122, 0, -122)]


def test_refresh_raises_when_ledger_files_are_rewritten(
    spark, ledger, tmp_path, folder
):
    summary = StoredSummary(spark, folder)
    store_table(ledger[0], str(tmp_path), "transactions")
    summary.refresh(str(tmp_path))
    store_table(ledger[0], str(tmp_path), "transactions")
    with pytest.raises(LedgerRewrittenError):
        summary.refresh(str(tmp_path))
    assert collect_rows(summary.current(), "year", "total_debit") == [(2023, 30)]
