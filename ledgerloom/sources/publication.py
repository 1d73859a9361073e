"""Status markers that prevent readers from mixing tables from different runs of a job.

Spark overwrites one table at a time. A job that overwrites several marks the folder's ``_STATUS``
file as unfinished before its first write and as finished after its last.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerloom.sources.filesystem import exists, read_text, write_text

STATUS_FILE = "_STATUS"

_UNFINISHED = "unfinished\n"
_FINISHED = "finished\n"
_OUTDATED = "outdated\n"


class UnfinishedOutputError(RuntimeError):
    """Raised when the job writing a folder is running, was interrupted or had its input replaced."""


@contextmanager
def publication(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a folder as unfinished on entry and as finished if the block succeeds."""
    write_text(spark, f"{folder}/{STATUS_FILE}", _UNFINISHED)
    yield
    write_text(spark, f"{folder}/{STATUS_FILE}", _FINISHED)


@contextmanager
def database_publication(spark: SparkSession, folder: str) -> Iterator[None]:
    """Wrap ledger table writes in a `publication` and mark any existing reports as outdated."""
    with publication(spark, folder):
        reports_status_file = f"{reports_folder(folder)}/{STATUS_FILE}"
        if exists(spark, reports_status_file):
            write_text(spark, reports_status_file, _OUTDATED)
        yield


def reports_folder(database_dir: str) -> str:
    """Return the path of a database's reports folder."""
    return f"{database_dir}/reports"


def require_finished(spark: SparkSession, folder: str) -> None:
    """Raise if a folder is unfinished or outdated. Plain input with no status file is accepted."""
    status_file = f"{folder}/{STATUS_FILE}"
    if (
        exists(spark, status_file)
        and (status := read_text(spark, status_file)) != _FINISHED
    ):
        reason = "is outdated" if status == _OUTDATED else "has not finished"
        raise UnfinishedOutputError(
            f"The last run that wrote {folder} {reason}; run the job again."
        )
