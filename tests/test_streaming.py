"""Streaming jobs match the batch result despite out-of-order data, restarts and a crash."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from ledgerloom.sources.statement_files import stream_statements
from ledgerloom.sources.tables import read_tables, stream_table
from ledgerloom.streaming.posting_alerts import PostingAlertStream
from ledgerloom.streaming.review_matches import ReviewMatchStream
from ledgerloom.streaming.statement_ingest import StatementIngestStream
from tests.support import (
    write_table_file,
    collect_rows,
    scans_of,
    make_statement_xml,
    table,
    collect_values,
)

PARTS = 3


def test_running_stream_ingests_new_xml_files(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = StatementIngestStream(spark, folder)
    query = job.start(
        stream_statements(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for statement_id in (2, 1):
            (tmp_path / "upload").write_text(
                make_statement_xml(("May", statement_id, 0, 0))
            )
            # The second file to arrive has a modification time decades before the first.
            os.utime(tmp_path / "upload", (statement_id * 8e8, statement_id * 8e8))
            (tmp_path / "upload").rename(input_dir / f"{statement_id}.xml")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "statement_id", "versions", "total_debit") == [
        (2, 2, 2)
    ]
    assert sorted(collect_values(job.periods.history(), "statement_id")) == [1, 2]


def test_empty_files_and_duplicate_ids_are_quarantined_across_batches(
    spark, tmp_path, folder
):
    def write_and_process(debits_by_file):
        for relative_path, debit in debits_by_file.items():
            (tmp_path / "inbox" / relative_path).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / "inbox" / relative_path).write_text(
                make_statement_xml(("May", debit, 0, 0)) if debit else ""
            )
        job = StatementIngestStream(spark, folder)
        job.catch_up(stream_statements(spark, str(tmp_path / "inbox")))
        return job

    write_and_process({"a/1.xml": 10, "b/1.xml": 20, "a/2.xml": None})
    write_and_process({"c/1.xml": 40, "c/0.xml": 5})
    job = write_and_process(
        {"d/e/f/3.xml": None, "d/_upload.xml": None, "d/notes.txt": None}
    )
    assert collect_rows(job.result(), "statement_id", "versions", "total_debit") == [
        (1, 2, 10)
    ]
    assert collect_rows(
        job.quarantine.history(), "source_file", "reason", order=["source_file"]
    ) == [
        ("a/2.xml", "malformed"),
        ("b/1.xml", "duplicate_number"),
        ("c/1.xml", "duplicate_number"),
        ("d/e/f/3.xml", "malformed"),
    ]


def test_micro_batch_prunes_history_outside_match_window(spark, tmp_path, folder):
    def write_and_process(lines, reviews):
        write_table_file(tmp_path, "journal_lines", lines)
        write_table_file(tmp_path, "audit_reviews", reviews)
        source_tables = "journal_lines", "audit_reviews"
        streams = (stream_table(spark, str(tmp_path), name) for name in source_tables)
        return ReviewMatchStream(spark, folder).catch_up(*streams)

    quarters = [
        datetime(year, month, 10) for year in (2022, 2023) for month in (1, 4, 7, 10)
    ]
    for quarter_indices in (range(4), range(4, 8)):
        write_and_process(
            [dict(txn_id=n, posted_at=quarters[n]) for n in quarter_indices],
            [
                dict(review_id=n, txn_id=100 + n, reviewed_at=quarters[n])
                for n in quarter_indices
            ],
        )
    month = timedelta(days=30)
    with scans_of(spark, f"{folder}/lines/increment=1") as line_rows_scanned:
        with scans_of(spark, f"{folder}/reviews/increment=1") as review_rows_scanned:
            matches_df = write_and_process(
                [dict(txn_id=103, posted_at=quarters[3] - month)],
                [
                    dict(review_id=10 + n, txn_id=n, reviewed_at=quarters[n] + month)
                    for n in (0, 7)
                ],
            )
    assert (sum(line_rows_scanned), sum(review_rows_scanned)) == (2, 1)
    assert sorted(collect_rows(matches_df, "review_id", "lag_hours")) == [
        (3, 720),
        (10, 720),
        (17, 720),
    ]


def test_alert_stream_rejects_out_of_order_lines_for_an_account(
    spark, tmp_path, folder
):
    def write_and_process(*txn_ids):
        write_table_file(
            tmp_path,
            "journal_lines",
            [dict(txn_id=txn_id, debit=1) for txn_id in txn_ids],
        )
        lines_df = stream_table(spark, str(tmp_path), "journal_lines")
        PostingAlertStream(spark, folder).catch_up(lines_df)

    write_and_process(5)
    with pytest.raises(StreamingQueryException, match="Line 4 arrived after line 5"):
        write_and_process(4, 6)
