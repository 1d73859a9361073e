"""Tests for stored tables, incremental tables and scratch storage."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.plans.adhoc import run_sql
from ledgerloom.plans.running import run_concurrently
from ledgerloom.sources import tables
from ledgerloom.sources.schemas import JOURNAL
from ledgerloom.sources.scratch import materialize, scratch_path
from tests.support import (
    write_table_file,
    collect_rows,
    settings,
    table,
    collect_values,
    writes_to,
)


def test_conform_table_defaults_missing_amount_to_zero_and_preserves_nulls(spark):
    lines_df = table(spark, "journal_lines", [dict(debit=None)]).drop(
        "credit", "description"
    )
    actual_df = tables.conform_table(lines_df, "transactions")
    assert actual_df.schema.toNullable() == JOURNAL.schema.toNullable()
    assert collect_rows(actual_df, "debit", "credit", "description") == [
        (None, 0, None)
    ]


def test_read_feed_fills_missing_column_with_default(spark, folder):
    feed_df = table(spark, "journal_feed", [dict(debit=None)]).drop("credit")
    feed_df.write.parquet(tables.table_path(folder, "journal_feed"))
    assert collect_rows(tables.read_feed(spark, folder), "debit", "credit") == [
        (None, "0")
    ]


def test_conform_table_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="month"):
        tables.conform_table(
            table(spark, "journal_lines", []).drop("month"), "transactions"
        )


def test_overwrite_ignore_and_append_write_modes(spark, folder):
    def make_lines(year):
        return table(spark, "transactions", [dict(year=year)])

    tables.write_table(make_lines(2020), folder, "transactions")
    tables.write_table(make_lines(2021), folder, "transactions")
    tables.write_table(make_lines(2022), folder, "transactions", mode="ignore")
    tables.append_table(make_lines(2023), folder, "transactions")
    stored_df = tables.read_table(spark, folder, "transactions")
    assert collect_values(stored_df, "year", order=["year"]) == [2021, 2023]
    assert stored_df.columns == JOURNAL.columns
    assert Path(folder, "transactions.parquet", "year=2023").is_dir()


@pytest.mark.parametrize("years", [3, 40])
def test_journal_is_partitioned_by_year_without_sort_or_shuffle_in_plan(
    spark, folder, years
):
    write_table_file(
        folder, "journal_lines", [dict(year=1990 + n % years) for n in range(120)]
    )
    lines_df = tables.read_table(spark, folder, "journal_lines")
    with writes_to(spark, tables.table_path(folder, "transactions")) as plans:
        stored_df = tables.write_table(lines_df, folder, "transactions")
    assert [nodes & {"Sort", "Exchange"} for nodes in plans] == [set()]
    assert sorted(collect_rows(stored_df)) == sorted(collect_rows(lines_df))
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == years


def test_write_table_preserves_session_open_file_limit(spark, folder):
    write = partial(
        tables.write_table, table(spark, "transactions", [{}]), name="transactions"
    )
    run_concurrently(spark, *(partial(write, f"{folder}/{n}") for n in range(3)))
    pytest.raises(AnalysisException, write, f"{folder}/0", mode="error")
    assert spark.conf.get(tables.OPEN_FILES_SETTING, None) is None
    with settings(spark, {tables.OPEN_FILES_SETTING: 2}):
        write(f"{folder}/0")
        assert spark.conf.get(tables.OPEN_FILES_SETTING) == "2"


def test_run_sql_resolves_both_journal_names_and_binds_parameters(spark, folder):
    write_table_file(folder, "journal_lines", [dict(debit=1), dict(debit=5)])
    for table_name in ("journal_lines", "transactions"):
        actual_df = run_sql(
            spark, folder, f"SELECT txn_id FROM {table_name} WHERE debit > :x", {"x": 2}
        )
        assert collect_rows(actual_df) == [(2,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "numbers")
