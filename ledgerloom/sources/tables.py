"""Read and write Parquet tables stored at ``<root>/<name>.parquet``."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.frames import union_all
from ledgerloom.sources.filesystem import exists, literal_pattern
from ledgerloom.sources.publication import require_finished
from ledgerloom.sources.schemas import COLUMN_DEFAULTS, TABLES

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# In a partitioned write, each task buffers at most one row group per open file.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 32 << 20

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


class Books(NamedTuple):
    """The three tables of a ledger database, with fields named after the tables."""

    accounts: DataFrame
    transactions: DataFrame
    monthly_summary: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{str(root).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails if ``root`` is marked as unfinished."""
    require_finished(spark, root)
    spec = TABLES[name]
    return (
        spark.read.schema(spec.schema)
        .parquet(table_path(root, name))
        .select(*spec.columns)
    )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def list_table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """List a table's files as ``file`` (a URI), ``path`` and ``size``, without opening them."""
    require_finished(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(table_path(root, name))
    return files.selectExpr("_metadata.file_path AS file", "path", "length AS size")


def read_table_files(
    spark: SparkSession, root: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read selected paths from `list_table_files`, adding each row's source ``file``."""
    spec = TABLES[name]
    reader = spark.read.schema(spec.schema).option("basePath", root)
    df = reader.parquet(*map(literal_pattern, paths))
    return df.select(*spec.columns, F.col("_metadata.file_path").alias("file"))


def resolve_journal_name(spark: SparkSession, root: str) -> str:
    """Return the journal table name: ``transactions`` if it exists, else ``journal_lines``."""
    return "transactions" if has_table(spark, root, "transactions") else "journal_lines"


def get_book_table_names(spark: SparkSession, root: str) -> tuple[str, str, str]:
    """Return the names of the `Books` tables under ``root``."""
    return "accounts", resolve_journal_name(spark, root), "monthly_summary"


def read_books(spark: SparkSession, root: str) -> Books:
    return Books(*read_tables(spark, root, *get_book_table_names(spark, root)))


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files, as input for `conform_table`."""
    require_finished(spark, root)
    return spark.read.option("mergeSchema", True).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Read ``journal_feed`` with its declared schema, filling missing columns with defaults."""
    feed = read_table(spark, root, "journal_feed")
    missing_cols = feed.drop(
        *read_raw_table(spark, root, "journal_feed").columns
    ).columns
    return ensure_parallelism(
        conform_table(feed.drop(*missing_cols), "journal_feed"), "feed_id"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that overrides ``maxFileAge`` so old files are not skipped."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLES[name].schema
    )
    # Use a glob pattern so the table can be either a single file or a directory.
    return reader.parquet(table_path(root, f"{{{name}}}"))


def conform_table(rows: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast columns to match a table's declared schema, then add the ``keep`` columns.

    A missing column gets its default (0 for debit and credit), or null if it is nullable.
    Existing nulls are preserved.
    """
    columns = []
    for field in TABLES[name].fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        elif field.nullable or field.name in COLUMN_DEFAULTS:
            value = F.lit(COLUMN_DEFAULTS.get(field.name))
        else:
            raise ValueError(f"Table {name} requires the column {field.name}.")
        columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns, *keep)


def write_table(
    rows: DataFrame, root: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Write rows to a table and return a DataFrame that reads it back.

    ``overwrite`` replaces the table, and ``ignore`` creates it only if it does not exist. Tables
    in ``TABLES`` use their declared partitioning. Partitioning adds no shuffle, and a task only
    sorts its rows if it reaches the limit on concurrent output writers.
    """
    path = table_path(root, name)
    partition_by = TABLES[name].partition_by if name in TABLES else ()
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with _concurrent_output_writers(rows.sparkSession):
            writer.parquet(path)
    else:
        writer.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def store_table(
    rows: DataFrame, root: str, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform rows to a table's declared schema and overwrite the table; see `conform_table`."""
    return write_table(conform_table(rows, name, keep), root, name)


def append_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Conform rows to a table's declared schema, append them and return the full table."""
    return write_table(conform_table(rows, name), root, name, mode="append")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores if the input has too few partitions.

    Use before expensive per-row work. Large scans already have enough partitions and are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks can write partitions without sorting rows first.

    Spark only exposes this as a session config, so overlapping writes are reference-counted and
    the last one to finish unsets it. A user-configured value is not overridden.
    """
    with _unsorted_writes_lock:
        owns_conf = (
            spark in _unsorted_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
