"""Helpers for building test tables and inspecting results. All figures and names are synthetic."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.queries.definitions import load_sql_definition
from ledgerloom.sources.schemas import TABLES

NOON = datetime(2023, 1, 15, 12)

CHART = [
    dict(
        account_code=code,
        account_name=name,
        account_type=account_type,
        category=category,
    )
    for code, name, account_type, category in [
        ("1002", "Accounts Receivable", "Asset", "Trade"),
        ("2001", "Accounts Payable", "Liability", "Trade"),
        ("2003", "Tax Payable", "Liability", "Dues"),
        ("3100", "Shares", "Equity", "Owners"),
        ("4001", "Sales Revenue", "Income", "Turnover"),
        ("4002", "Service Revenue", "Income", "Turnover"),
        ("5001", "Cost of Goods Sold", "Expense", "Goods"),
        ("5002", "Salaries & Wages", "Expense", "People"),
        ("5110", "Freight", "Expense", "Goods"),
        ("5410", "Freight", "Expense", "Selling"),
        ("5810", "Fines", "expense", "Office"),
    ]
]

RULES = [
    dict(measure_name=measure, account_code=code, txn_type=txn_type, day_offset=offset)
    for measure, code, txn_type, offset in [
        ("sales", "4001", "Credit", 2),
        ("services", "4002", "Credit", 2),
        ("cogs", "5001", "Debit", 5),
        ("salaries", "5002", "Debit", 7),
        ("receivables", "1002", "Debit", 22),
        ("payables", "2001", "Credit", 25),
        ("tax", "2003", "Credit", 28),
    ]
]

# Defaults for columns a test row omits. The first column defaults to the 1-based row number.
_ROW_DEFAULTS = dict(
    entity_id=1,
    entity_name="Example Ltd",
    txn_date=date(2023, 1, 15),
    month="January",
    year=2023,
    account_code="5001",
    account_name="Cost of Goods Sold",
    txn_type="Debit",
    debit=0,
    credit=0,
    description="entry",
    voucher_type="Journal",
    total_debit=0,
    total_credit=0,
    closing_balance=0,
    net_profit_loss=0,
    base_date=date(2023, 1, 1),
    start_year=2023,
    **dict.fromkeys(
        ["posted_at", "sent_at", "submitted_at", "received_at", "reviewed_at"], NOON
    ),
)


def make_arrow_table(name, rows):
    columns = {}
    for position, field in enumerate(TABLES[name].fields):
        arrow_type = to_arrow_type(field.dataType)
        values = [
            row.get(
                field.name,
                row_number if position == 0 else _ROW_DEFAULTS.get(field.name),
            )
            for row_number, row in enumerate(rows, 1)
        ]
        if pa.types.is_decimal(arrow_type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        elif pa.types.is_string(arrow_type):
            values = [None if value is None else str(value) for value in values]
        columns[field.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema from dicts, defaulting omitted columns."""
    return spark.createDataFrame(
        make_arrow_table(name, list(rows)), TABLES[name].schema.toNullable()
    )


def write_table_file(root, name, rows):
    """Append rows to a table under `root` as a single Parquet part file."""
    location = Path(root) / f"{name}.parquet"
    location.mkdir(parents=True, exist_ok=True)
    part_number = len(list(location.iterdir()))
    pq.write_table(
        make_arrow_table(name, list(rows)), location / f"part-{part_number}.parquet"
    )


def make_statement_xml(*periods, root="ENVELOPE"):
    """Build statement XML from one (label, debit, credit, closing balance) tuple per period."""
    body = "".join(
        f"<DSPPERIOD>{label}</DSPPERIOD><DSPACCINFO>"
        f"<DSPDRAMT><DSPDRAMTA>{debit}</DSPDRAMTA></DSPDRAMT>"
        f"<DSPCRAMT><DSPCRAMTA>{credit}</DSPCRAMTA></DSPCRAMT>"
        f"<DSPCLAMT><DSPCLAMTA>{closing}</DSPCLAMTA></DSPCLAMT></DSPACCINFO>\n"
        for label, debit, credit, closing in periods
    )
    return f"<{root}>\n{body}</{root}>"


def collect_rows(df, *columns, order=()):
    """Collect rows as tuples with decimals converted to floats, sorted by `order` if given."""
    ordered_df = df.orderBy(*order) if order else df
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in ordered_df.select(*(columns or df.columns)).collect()
    ]


def collect_values(df, column, order=()):
    return [value for (value,) in collect_rows(df, column, order=order)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats approximately and the rest exactly."""
    assert len(actual) == len(expected)
    if any(isinstance(value, float) for row in expected for value in row):

        def sort_key(row):
            return repr([value for value in row if not isinstance(value, float)])

        def approx_if_float(value):
            return (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )

        for actual_row, expected_row in zip(
            sorted(actual, key=sort_key), sorted(expected, key=sort_key)
        ):
            assert list(actual_row) == [
                approx_if_float(value) for value in expected_row
            ]
    else:
        actual_counts = Counter(map(tuple, actual))
        expected_counts = Counter(map(tuple, expected))
        assert (
            list(actual_counts - expected_counts)[:5]
            == list(expected_counts - actual_counts)[:5]
            == []
        )


def run_sql_definition(root, name):
    """Run a query's SQL definition in DuckDB on the tables under `root`; return (columns, rows)."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            location = Path(root) / f"{table_name}.parquet"
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        result = connection.sql(load_sql_definition(name))
        return result.columns, result.fetchall()


def assert_matches_sql_definition(df, root, name):
    columns, rows = run_sql_definition(root, name)
    assert rows
    assert_same_rows(df.select(*columns).collect(), rows)


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_sql_executions(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    return store, spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava


@contextmanager
def scans_of(spark, location):
    """Yield a list, filled on exit with the row count of each Parquet scan at or under `location`."""
    row_counts = []
    spark.range(1).collect()
    store, as_java = _get_sql_executions(spark)
    first_id = store.executionsList().last().executionId() + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield row_counts
    store, as_java = _get_sql_executions(spark)
    counts_by_metric = {}
    for execution_id in range(
        first_id, store.executionsList().last().executionId() + 1
    ):
        # The map's keys are Java Longs, so a lookup with a Python int would not match.
        entries = store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and str(location) in node.desc():
                metric_ids = {
                    metric.name(): str(metric.accumulatorId())
                    for metric in as_java(node.metrics())
                }
                if (metric_id := metric_ids["number of output rows"]) in metric_values:
                    counts_by_metric[metric_id] = int(
                        metric_values[metric_id].replace(",", "")
                    )
    row_counts += counts_by_metric.values()


@contextmanager
def writes_to(spark, location):
    """Yield a list, filled on exit with the set of plan node names for each write to `location`."""
    plans = []
    spark.range(1).collect()
    first_id = _get_sql_executions(spark)[0].executionsList().last().executionId() + 1
    yield plans
    store, as_java = _get_sql_executions(spark)
    for execution_id in range(
        first_id, store.executionsList().last().executionId() + 1
    ):
        nodes = list(as_java(store.planGraph(execution_id).allNodes()))
        if any(
            "InsertInto" in node.name() and str(location) in node.desc()
            for node in nodes
        ):
            plans.append({node.name() for node in nodes})


@contextmanager
def memory_peaks(spark):
    """Yield a list, filled on exit with the peak task memory in bytes of each aggregate or sort."""
    peaks = []
    spark.range(1).collect()
    first_id = _get_sql_executions(spark)[0].executionsList().last().executionId() + 1
    yield peaks
    store, as_java = _get_sql_executions(spark)
    for execution_id in range(
        first_id, store.executionsList().last().executionId() + 1
    ):
        entries = store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in as_java(store.planGraph(execution_id).allNodes()):
            metric_ids = {
                metric.name(): str(metric.accumulatorId())
                for metric in as_java(node.metrics())
            }
            if (metric_id := metric_ids.get("peak memory")) in metric_values:
                # Spark reports the sizes in the order total, min, median, max.
                size, unit = re.findall(
                    r"([\d.]+) ([KMG]?)i?B", metric_values[metric_id]
                )[-1]
                peaks.append(float(size) * 1024 ** ["", "K", "M", "G"].index(unit))
