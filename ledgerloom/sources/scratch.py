"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from ledgerloom.sources.filesystem import create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``, kept until the application ends."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        run_folder = f"{shared_folder.rstrip('/')}/ledgerloom-{uuid4().hex}"
        create_temp_folder(spark, run_folder)
        _run_folders[shared_folder] = run_folder
    return f"{_run_folders[shared_folder]}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates lineage, avoids recomputation across consumers, and gives the planner accurate
    size statistics for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, prefix: str, agg_exprs: Sequence[Column]
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with a row of aggregates computed over it."""
    materialized_df = materialize(df, prefix)
    return materialized_df, materialized_df.agg(*agg_exprs).first()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return _create_local_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-")
