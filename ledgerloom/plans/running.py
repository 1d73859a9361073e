"""Shared job utilities for running independent steps concurrently and reporting metrics."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import write_table

Result = TypeVar("Result")

_log = logging.getLogger("ledgerloom")

_MAX_CONCURRENT_STEPS = 8
_MAX_LOGGED_ROWS = 20


class ControlFailure(RuntimeError):
    """Raised when a job's output fails its post-write checks."""


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def report(metrics: DataFrame, output: str, name: str) -> DataFrame:
    """Write a small table of job metrics alongside the job's output, and log them."""
    stored_metrics = write_table(metrics, output, name)
    if _log.isEnabledFor(logging.INFO):
        for row in stored_metrics.take(_MAX_LOGGED_ROWS):
            _log.info("%s: %s", name, row.asDict())
    return stored_metrics
