"""Shard rows into contiguous ranges of a Hilbert curve over several metadata dimensions.

Rows that are close on the curve are close in every dimension, so each shard covers a narrow range
of each, and a filter on any dimension can skip most shards. A lexicographic sort would only allow
data skipping on the first column.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ordering import with_prefix_sums

_PLACEMENT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    balance: Literal["rows"] | Column = "rows",
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (a gapless index within the shard) to every row.

    Each dimension, of any atomic type, is split into ``2 ** bits`` quantile buckets, with nulls
    first. Shard row counts are equal to within one. If ``balance`` is a size column (null or less
    than 1 counts as 1), shard totals are equal to within the largest size. Rows in the same grid
    cell are ordered by ``tie_break`` and may span shards, so hot values do not cause skew.

    Duplicate rows each get their own slot, and some shards stay empty if there are too few rows.
    Existing placement columns are replaced. All other columns are carried through the shuffle, so
    pass narrow rows where possible.
    """
    if shards < 1 or bits < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "There must be a shard, a dimension and at most 63 bits in all."
        )

    def compute_curve_index(*buckets: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([bucket.to_numpy() for bucket in buckets], bits))

    df = df.drop(*_PLACEMENT_COLUMNS)
    bucket_cols = [_quantile_bucket(df, dimension, bits) for dimension in dimensions]
    weight = F.greatest(balance, F.lit(1)) if isinstance(balance, Column) else F.lit(1)
    indexed_df = df.select(
        F.struct("*").alias("row"),
        F.arrow_udf(compute_curve_index, "long")(*bucket_cols).alias("curve_index"),
        F.struct(*tie_break).alias("tie"),
        weight.cast("long").alias("weight"),
    )
    ranked_df = with_prefix_sums(
        indexed_df, ["curve_index", "tie"], rank=F.lit(1), load=F.col("weight")
    )
    sharded_df = ranked_df.withColumn(
        "shard", _equal_width_bucket(F.col("load"), "weight", "load_total", shards)
    )
    # Small enough to broadcast: one row per shard.
    first_ranks_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return sharded_df.join(first_ranks_df, "shard").select(
        "row.*",
        "curve_index",
        "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"),
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and the ``min_`` and ``max_`` of each dimension."""
    bounds = [
        agg_func(dimension).alias(f"{agg_func.__name__}_{dimension}")
        for dimension in dimensions
        for agg_func in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def write_shards(
    sharded_df: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write rows as Parquet, partitioned by shard and sorted in Hilbert curve order.

    Each file's min/max statistics then bound all dimensions, which enables file skipping.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each grid point using Skilling's transform (2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: each decoded bit is the XOR of the bits so far.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Bucket each value by its midrank: the fraction of rows below it, counting ties as half."""
    value_counts_df = df.groupBy(F.col(dimension).alias("value")).count()
    ranked_df = with_prefix_sums(
        value_counts_df, ["value"], below=F.col("count")
    ).filter("value IS NOT NULL")
    bucket = _equal_width_bucket(F.col("below"), "count", "below_total", 1 << bits)
    lower_bounds_df = ranked_df.groupBy(bucket.alias("cell")).agg(
        F.min("value").cast("string")
    )
    data_type = df.schema[dimension].dataType

    def build_binary_search(buckets: list) -> Column:
        if len(buckets) == 1:
            return F.lit(buckets[0][0])
        lower = buckets[: len(buckets) // 2]
        upper = buckets[len(buckets) // 2 :]
        is_upper = F.col(dimension) >= F.lit(upper[0][1]).cast(data_type)
        return F.when(is_upper, build_binary_search(upper)).otherwise(
            build_binary_search(lower)
        )

    return build_binary_search([(0, None), *sorted(lower_bounds_df.collect())])


def _equal_width_bucket(
    offset: Column, size_col: str, total_col: str, n_buckets: int
) -> Column:
    """Return the equal-width bucket containing an interval's midpoint, using exact arithmetic."""
    doubled_midpoint = (2 * offset + F.col(size_col)).cast("decimal(20,0)")
    return F.call_function(
        "div", doubled_midpoint * n_buckets, 2 * F.col(total_col)
    ).cast("int")
