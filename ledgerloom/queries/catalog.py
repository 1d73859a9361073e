"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    audit,
    jobs,
    ledger,
    management,
    models,
    quality,
    reports,
    statements,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    jobs,
    statements,
    ledger,
    tables,
    reports,
    quality,
    management,
    audit,
    streams,
    models,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
