"""Path operations that the DataFrame API does not provide, for any Hadoop file system."""

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.float64(), "is_folder": pa.bool_()}
)
_PARALLEL_LISTING_DEPTH = 2


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def total_size_exceeds(
    spark: SparkSession, folders: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the folders' total size exceeds ``max_bytes``, stopping as soon as it does."""
    resolved = (_resolve_hadoop_path(spark, folder) for folder in folders)
    sizes = (fs.getContentSummary(path).getLength() for fs, path in resolved)
    return any(total_bytes > max_bytes for total_bytes in accumulate(sizes))


def literal_pattern(location: str) -> str:
    """Escape glob characters so readers that expand wildcards match the location literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, using Spark's default scheme and host where omitted."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def resolve_executor_filesystem(qualified_location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(
        quote(qualified_location, safe="/:@").replace("s3a://", "s3://", 1)
    )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit. Raise if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def list_empty_files(spark: SparkSession, location: str) -> DataFrame:
    """List the zero-byte files at or below a location, which Spark's file scans skip.

    Returns each file's ``path`` and ``modified`` timestamp as of when the DataFrame is evaluated.
    Folders in the first few levels are distributed across executors and listed recursively.
    Like Spark, this skips names that begin with a dot or an underscore.
    """
    roots = F.lit(glob_paths(spark, location)).cast("array<string>")
    entries = spark.tvf.explode(roots).selectExpr(
        "col AS path", "0d AS modified", "true is_folder"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(
            partial(_expand_folders, False), entries.schema
        ).repartition(num_partitions)
    empty_files = entries.mapInArrow(partial(_expand_folders, True), entries.schema)
    return empty_files.select("path", F.timestamp_seconds("modified").alias("modified"))


def _expand_folders(
    to_the_bottom: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its empty files and subfolders, recursing if ``to_the_bottom``."""
    for batch in batches:
        entries = [entry for entry in batch.to_pylist() if not entry["is_folder"]]
        folders = batch["path"].filter(batch["is_folder"]).to_pylist()
        while folders:
            for entry in _list_entries(folders.pop()):
                if entry["is_folder"] and to_the_bottom:
                    folders.append(entry["path"])
                else:
                    entries.append(entry)
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _list_entries(location: str) -> Iterator[dict]:
    fs, path = resolve_executor_filesystem(location)
    entries = {location: fs.get_file_info(path)}
    if entries[location].type == FileType.Directory:
        children = fs.get_file_info(FileSelector(path))
        entries = {
            f"{location}/{i.base_name}": i
            for i in children
            if i.base_name[0] not in "._"
        }
    for entry_path, info in entries.items():
        if info.type == FileType.Directory or info.size == 0:
            modified = (info.mtime_ns or 0) / 1e9
            yield {
                "path": entry_path,
                "modified": modified,
                "is_folder": not info.is_file,
            }


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


# Pickle the listing helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
