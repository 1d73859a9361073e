"""Test the CLI using the shared test Spark session."""

from functools import partial
from pathlib import Path

import pytest

from ledgerloom.cli import STATE_STORE_SETTING, main
from ledgerloom.plans.running import run_concurrently
from tests.support import settings, make_statement_xml

# Maps each command and its options to a path it must create in the output directory.
COMMAND_OUTPUTS = {
    "statements-to-journal": "transactions.parquet",
    "statements-to-pack": "reports/balance_sheet.parquet",
    "clean-ledger": "control_totals.parquet",
    "close-years": "closing_checks.parquet",
    "audit-trail --as-of 2025-01-31": "history/increment=1",
    "build-database --opening 10": "row_counts.parquet",
    "build-and-report": "reports/health_scorecard.parquet",
    "load-tables --only-absent": "control_totals.parquet",
    "report-pack --short --by": "high_debits.parquet",
    "load-feed": "quarantine/increment=1",
    "merge-feed": "ledger/increment=1",
    "refresh-summary --entered-before 2024-01-01": "progress/increment=0",
    "stream --job monthly-summary --files-per-batch 1": "summary/increment=1",
}


def test_each_command_writes_expected_output(spark, sample_data, tmp_path):
    def run_command(command_line):
        command, *options = command_line.split()
        main([command, f"{sample_data}/sf0.001", str(tmp_path / command), *options])
        assert (
            tmp_path / command / COMMAND_OUTPUTS[command_line] / "_SUCCESS"
        ).exists()

    with settings(spark, {STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING)}):
        run_concurrently(
            spark,
            *(partial(run_command, command_line) for command_line in COMMAND_OUTPUTS),
        )
    assert "RocksDB" in (tmp_path / "stream/checkpoint/offsets/0").read_text()


def test_converts_single_xml_file_to_workbook_and_database(
    spark, tmp_path, folder, capsys
):
    xml_path = tmp_path / "my books.xml"
    xml_path.write_text(
        make_statement_xml(("December", "", 5, 5), ("January", "", 7, 12))
    )
    main(["convert-statements", str(xml_path), folder])
    (index_row,) = spark.read.parquet(f"{folder}/workbook_index.parquet").collect()
    assert list(Path(folder).rglob("*.xlsx")) == [
        Path(folder, index_row.folder, "my books.xlsx")
    ]
    main(["statements-to-reports", str(xml_path), folder, "--start-year", "2030"])
    capsys.readouterr()
    main(["sql", folder, "SELECT max(year) FROM monthly_summary"])
    assert "2031" in capsys.readouterr().out


def test_rejects_output_path_equal_to_input_path(spark, folder):
    with pytest.raises(SystemExit):
        main(["load-tables", folder, f"file://{folder}/"])
