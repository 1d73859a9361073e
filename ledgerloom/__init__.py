"""Accounting analytics on Spark: statement ingestion, ledger maintenance, checks and reports."""

__version__ = "0.2.0"
