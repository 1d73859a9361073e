"""Pack training examples into sequences using vector bin packing with three capacity limits.

Instruction data needs more than a token limit: attention kernels cap the number of segments per
sequence, and capping loss tokens keeps sequences evenly weighted. Sequences are filled one at a
time with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit,
select the one whose demand vector has the largest weighted dot product with the remaining capacity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.llm.joins import materialize_for_join
from ledgerloom.llm.tokenizing import UINT32
from ledgerloom.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_spans: str | None = None,
) -> DataFrame:
    """Split tokenized examples into pieces that each fit in an empty sequence.

    ``examples`` must have ``doc_id`` and ``ids``, as returned by `tokenize`. ``loss_spans``
    optionally names an array column of disjoint ``(start, stop)`` token ranges that contribute to
    the loss, such as the responses in a dialogue. If it is omitted or null, all tokens contribute.
    Examples that fit are not split, and those with null or empty ``ids`` are dropped. Returns
    ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``loss_tokens`` and ``ids``.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    doc_tokens = F.col("doc_tokens")

    def count_loss_tokens(start: Column, stop: Column) -> Column:
        def add_overlap(total: Column, span: Column) -> Column:
            overlap = F.least(span["stop"], stop) - F.greatest(span["start"], start)
            return total + F.greatest(overlap, F.lit(0))

        return F.coalesce(
            F.aggregate("spans", F.lit(0).cast("long"), add_overlap), stop - start
        )

    spans = F.col(loss_spans) if loss_spans else F.lit(None)
    with_counts = examples.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / UINT32.itemsize).cast("long").alias("doc_tokens"),
        spans.cast("array<struct<start: long, stop: long>>").alias("spans"),
    ).filter(doc_tokens > 0)
    within_loss_limit = count_loss_tokens(F.lit(0), doc_tokens) <= limits.loss_tokens
    step = F.when(within_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    starts = F.sequence(F.lit(0), doc_tokens - 1, "step")

    def split_token_ids(ids: Column) -> Column:
        def build_piece(start: Column) -> Column:
            length = F.least("step", doc_tokens - start)
            byte_offset, byte_length = (
                (tokens * UINT32.itemsize).cast("int") for tokens in (start, length)
            )
            return F.struct(
                start.alias("start"),
                length.alias("length"),
                count_loss_tokens(start, start + length).alias("loss_tokens"),
                F.substring(ids, byte_offset + 1, byte_length).alias("ids"),
            )

        return F.transform(starts, build_piece)

    # Every read of a binary column copies it, so bind the ids to a lambda variable once.
    pieces = F.flatten(F.transform(F.array("ids"), split_token_ids))
    return with_counts.withColumn("step", step).select(
        "doc_id", "doc_tokens", F.inline(pieces)
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 2048
) -> DataFrame:
    """Assign each row from `split_examples` a ``sequence_id`` and a contiguous ``offset`` in it.

    Pieces are hash-partitioned into pools of about ``pool_size`` that are packed independently,
    so long documents and large sources cannot cause task skew. Only ``doc_id``, ``start``,
    ``length`` and ``loss_tokens`` are read. Other columns pass through, except that existing
    placement columns are overwritten. Ties go to the smaller ``doc_id``. Null ids and duplicate
    rows are packed normally, and a piece that exceeds the limits gets its own sequence. Sequence
    ids are unique but may have gaps near the end of the range.
    """
    pieces = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS, "_pool", "_crowded"), "pieces"
    )
    n_pools = max(1, -(-pieces.count() // pool_size))
    output_schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        lengths, loss_tokens = (
            pool[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        local_ids, offsets = dot_product_fit(
            np.stack([lengths, np.ones_like(loss_tokens), loss_tokens]), limits
        )
        pool = pool.append_column(
            "sequence_id", pa.array(local_ids * n_pools + key[0].as_py())
        )
        return pool.append_column("offset", pa.array(offsets)).drop_columns("_pool")

    return (
        _assign_pools(pieces, n_pools, pool_size)
        .groupBy("_pool")
        .applyInArrow(pack_pool, output_schema)
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Combine packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``segments`` and ``ids``. Each sequence is padded to
    ``limits.tokens`` unless its length is already a power of two.
    """
    fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("parts"),
    )
    padding = F.lit(np.full(limits.tokens, pad_id, UINT32).tobytes())
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        limits.tokens - F.col("n_tokens")
    )
    padding = F.substring(padding, 1, (pad_length * UINT32.itemsize).cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
        F.aggregate(
            "parts.ids",
            F.lit(b""),
            lambda acc, x: F.concat(acc, x),
            lambda ids: F.concat(ids, padding),
        ).alias("ids"),
    )


def dot_product_fit(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and token offset of each item. ``demands`` has one row per limit.

    Each limit is weighted by the number of bins it alone would require, so the tightest dominates.
    """
    capacity = np.array(limits, np.float64)
    pending_demands = demands.astype(np.float64)
    weights = pending_demands.sum(axis=1) / capacity**3
    items = np.arange(demands.shape[1])
    bins = np.zeros_like(items)
    offsets = np.zeros_like(items)

    current_bin = 0
    while len(items):
        remaining_capacity = capacity.copy()
        is_pending = np.ones(len(items), bool)
        fits = is_pending.copy()
        while fits.any():
            best = np.where(
                fits, (weights * remaining_capacity) @ pending_demands, -1
            ).argmax()
            bins[items[best]], offsets[items[best]] = (
                current_bin,
                limits.tokens - remaining_capacity[0],
            )
            remaining_capacity -= pending_demands[:, best]
            is_pending[best] = False
            fits = is_pending & (pending_demands <= remaining_capacity[:, None]).all(
                axis=0
            )
        items = items[is_pending]
        pending_demands = pending_demands.compress(is_pending, axis=1)
        current_bin += 1
    return bins, offsets


def _assign_pools(materialized: DataFrame, n_pools: int, pool_size: int) -> DataFrame:
    """Assign ``_pool`` by id hash. Pools skewed by duplicate or null ids are rehashed by row position."""
    pool_by_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    pool_by_position = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(n_pools)
    )
    pool_counts = materialized.groupBy(pool_by_id.alias("_crowded")).count()
    skewed_pools = materialize_for_join(
        pool_counts.filter(F.col("count") > 2 * pool_size).drop("count"), "pools"
    )
    return (
        materialized.withColumn("_pool", pool_by_position)
        .join(skewed_pools, pool_by_id == F.col("_crowded"), "left")
        .withColumn(
            "_pool",
            F.when(F.col("_crowded").isNull(), pool_by_id).otherwise(F.col("_pool")),
        )
        .drop("_crowded")
    )
