"""Run ad hoc SQL queries against the stored tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import TABLES
from ledgerloom.sources.tables import has_table, read_table

# Example query with the named parameters first_day and last_day.
EXPENSE_PAYMENTS_SQL = """
    SELECT entity_id, category, count(*) AS line_count,
           CAST(sum(debit) AS DECIMAL(18, 2)) AS total_debit, max(debit) AS largest_debit,
           min(txn_date) AS first_date, max(txn_date) AS last_date
    FROM journal_lines JOIN accounts USING (account_code)
    WHERE txn_date BETWEEN :first_day AND :last_day
      AND voucher_type = 'Payment' AND account_type = 'Expense'
    GROUP BY entity_id, category
"""


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register the declared tables under ``root`` as temporary views and return the view names.

    The journal is available as both ``transactions`` and ``journal_lines``.
    """
    views = {
        name: read_table(spark, root, name)
        for name in TABLES
        if has_table(spark, root, name)
    }
    journal_df = views.get("transactions", views.get("journal_lines"))
    if journal_df is not None:
        views = {"transactions": journal_df, "journal_lines": journal_df, **views}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(
    spark: SparkSession,
    root: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL on the tables under ``root``, binding ``parameters`` to ``:name`` markers."""
    register_tables(spark, root)
    return spark.sql(query, args=dict(parameters or {}))
