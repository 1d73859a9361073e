"""Helpers for running NumPy code over text on the executors, in slices of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.ragged import iter_batch_ranges

T = TypeVar("T")

SLICE_BYTES = 2 << 20
_FAN_IN = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    By default a batch can hold 64 MB of text and is copied several times between the JVM and the
    Python worker, all in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` to bound task memory. A single value is never split."""
    for start, stop in iter_batch_ranges(
        pc.binary_length(values).to_numpy(), max_bytes
    ):
        yield slice(start, stop)


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a getter for the worker-local copy.

    The copy is reused across tasks, so it can hold a cache. Tasks that use a broadcast model also
    read text, so this calls `set_default_arrow_batch_size` as well.
    """
    set_default_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        state = broadcast.value
        if "copy" not in state:
            state["copy"] = pickle.loads(state["pickled"])
        return state["copy"]

    return get_worker_copy


def apply_to_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column, which must not contain nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)(text)


def tree_aggregate(
    df: DataFrame,
    summarize: Callable[[pa.Array], T],
    merge: Callable[[T, T], T],
    zero_value: T,
) -> T:
    """Aggregate a single-column DataFrame into a summary of bounded size.

    Each task merges the summaries of its slices. Task summaries are then combined by tree
    reduction, so no process receives more than sixteen, regardless of the number of tasks.
    """

    def merge_and_serialize(summaries: Iterator[T]) -> Iterator[pa.RecordBatch]:
        for first in summaries:
            payload = zstandard.compress(
                pickle.dumps(reduce(merge, summaries, first)), 1
            )
            yield pa.record_batch({"summary": [payload]})

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarize(batch[0][row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[0])
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            _deserialize(payload.as_py()) for batch in batches for payload in batch[0]
        )

    n_partitions = df.rdd.getNumPartitions()
    summaries_df = df.mapInArrow(summarize_partition, "summary binary")
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        keyed_df = summaries_df.withColumn(
            "task", F.spark_partition_id() % n_partitions
        )
        summaries_df = keyed_df.repartitionById(n_partitions, "task").mapInArrow(
            merge_partition, "summary binary"
        )
    return reduce(
        merge, (_deserialize(row.summary) for row in summaries_df.collect()), zero_value
    )


def _deserialize(payload: bytes):
    return pickle.loads(zstandard.decompress(payload))
