"""Read statement exports from a document table or a directory of XML files."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.sources.filesystem import list_empty_files, qualify_path
from ledgerloom.sources.schemas import COLUMN_DEFAULTS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import (
    create_file_stream_reader,
    has_table,
    read_table,
    ensure_parallelism,
    stream_table,
)

# Account code for a statement that covers all of an entity's accounts.
ALL_ACCOUNTS_CODE = "ALL"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"pathGlobFilter": "*.[xX][mM][lL]", "recursiveFileLookup": "true"}
_ORIGIN_KEY = "ledgerloom.origin"


def read_statements(
    spark: SparkSession, location: str, start_year: int | None = None
) -> DataFrame:
    """Read the ``statement_exports`` table at ``location``, falling back to its XML files."""
    if has_table(spark, location, "statement_exports"):
        return ensure_parallelism(
            read_table(spark, location, "statement_exports"), "statement_id"
        )
    return read_statement_files(spark, location, start_year)


def read_statement_files(
    spark: SparkSession, location: str, start_year: int | None = None
) -> DataFrame:
    """Read XML files recursively, returning one row per file with its relative ``source_file``.

    The XML does not include the entity, account or year, so these are parsed from the path, e.g.
    ``entity_id=7/account_code=4001/start_year=2023/15.xml``. Each segment is optional; the
    defaults are entity 1, all accounts and ``start_year``. A numeric file name is used as the
    ``statement_id``; otherwise the ID is a hash of the path. Duplicate IDs raise ``ValueError``.
    """
    files = spark.read.format("binaryFile").options(**_FILE_OPTIONS).load(str(location))
    empty_files = materialize(_empty_files(spark, location), "empty-files")
    exports = _files_to_exports(union_all([files, empty_files]), location, start_year)
    duplicate = (
        exports.groupBy("statement_id").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"Several files in {location} are numbered {duplicate.statement_id}."
        )
    return exports


def stream_statements(
    spark: SparkSession,
    location: str,
    start_year: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream statements as files arrive; the streaming equivalent of `read_statements`.

    Spark skips zero-byte files; use `read_zero_byte_statements` to read those.
    """
    if has_table(spark, location, "statement_exports"):
        return stream_table(spark, location, "statement_exports", files_per_batch)
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    exports = _files_to_exports(
        reader.load(str(location), **_FILE_OPTIONS), location, start_year
    )
    return exports.withMetadata(
        "source_file", {_ORIGIN_KEY: json.dumps([str(location), start_year])}
    )


def read_zero_byte_statements(stream: DataFrame) -> DataFrame | None:
    """Return the zero-byte exports in a stream's source directory, re-listed on every read.

    Returns None if the stream's source is not XML files.
    """
    metadata = (
        stream.schema["source_file"].metadata if "source_file" in stream.columns else {}
    )
    if _ORIGIN_KEY not in metadata:
        return None
    location, start_year = json.loads(metadata[_ORIGIN_KEY])
    return _files_to_exports(
        _empty_files(stream.sparkSession, location), location, start_year
    )


def _empty_files(spark: SparkSession, location: str) -> DataFrame:
    """List zero-byte XML files, which must be reported as malformed exports."""
    return (
        list_empty_files(spark, location)
        .filter(F.lower("path").endswith(".xml"))
        .select(
            "path",
            F.col("modified").alias("modificationTime"),
            F.lit(b"").alias("content"),
        )
    )


def _files_to_exports(
    files: DataFrame, location: str, start_year: int | None
) -> DataFrame:
    root = qualify_path(files.sparkSession, location)
    path = F.col("path")
    source_file = (
        F.when(path == root, F.substring_index(path, "/", -1))
        .when(path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 2)))
        .otherwise(F.regexp_replace(path, r"^\w+:/+", ""))
    )
    file_number = F.regexp_extract(path, r"/(\d+)\.\w+$", 1).try_cast("bigint")
    hashed_path = F.shiftrightunsigned(F.xxhash64(source_file), 1)
    return files.select(
        F.coalesce(file_number, hashed_path).alias("statement_id"),
        _extract_path_value("entity_id", "bigint", COLUMN_DEFAULTS["entity_id"]),
        _extract_path_value("account_code", "string", ALL_ACCOUNTS_CODE),
        _extract_path_value("start_year", "int", start_year),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("xml_text"),
        source_file.alias("source_file"),
    )


def _extract_path_value(name: str, data_type: str, default: int | str | None) -> Column:
    raw_value = F.regexp_extract("path", f"/{name}=([^/]+)/", 1)
    return (
        F.when(raw_value != "", raw_value.cast(data_type))
        .otherwise(F.lit(default))
        .alias(name)
    )
