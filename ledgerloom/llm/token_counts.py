"""Exact token counts using a map-side, two-tier lookup that avoids shuffling pre-tokens.

The first tier is a compact hash table of the token lengths of frequent pre-tokens, broadcast to
all workers and probed for a whole slice at once. Misses fall back to the worker-local cache and
then to the tokenizer. The table only affects performance, never the counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.piece_table import MAX_PIECE_LENGTH, PieceCache
from ledgerloom.llm.ragged import from_binary, row_sums, to_binary
from ledgerloom.llm.tasks import apply_to_texts, tree_aggregate, broadcast_per_worker
from ledgerloom.llm.tokenizing import UINT32, CachingEncoder

_MISSING_LENGTH = 255
_EMPTY_PRETOKEN_COUNTS = pa.table(
    {"piece": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
)


class LengthTable:
    """Maps pre-tokens to one-byte token lengths. On collision, later entries overwrite earlier ones."""

    def __init__(self, pretokens: pa.Array, encoder: CachingEncoder):
        lengths = np.minimum(
            _encoded_lengths(encoder, pretokens), _MISSING_LENGTH
        ).astype(np.uint8)
        self._table = PieceCache(2 * len(pretokens))
        self._table.put(pretokens, to_binary(lengths, np.arange(len(lengths) + 1)))

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token, or -1 if it is not in the table."""
        lengths, _ = from_binary(
            self._table.get(pretokens).fill_null(bytes([_MISSING_LENGTH])), np.uint8
        )
        return np.where(lengths == _MISSING_LENGTH, -1, lengths.astype(np.int64))


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, table: LengthTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    No BOS or EOS tokens are added, and special tokens in a text follow the tokenizer's default
    handling. Null or empty texts have 0 bytes and 0 tokens, and long texts are not truncated. Null
    ids and duplicate rows are preserved. Pass a ``table`` built from earlier data to save a pass
    over the texts; otherwise one is built from ``docs_df``.
    """
    table = table or build_length_table(docs_df, tokenizer_file)
    get_table_and_encoder = broadcast_per_worker(
        docs_df.sparkSession, (table, CachingEncoder(tokenizer_file))
    )
    n_tokens = apply_to_texts(
        F.col("text"),
        lambda texts: _count_batch_tokens(*get_table_and_encoder(), texts),
        "long",
    )
    return select_texts(docs_df).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def build_length_table(
    docs_df: DataFrame, tokenizer_file: str, entries: int = 65_536
) -> LengthTable:
    """Build a length table of up to ``entries`` pre-tokens that are frequent across the corpus.

    Each task keeps a Misra-Gries summary of that size. The merged summary contains every pre-token
    with a relative frequency above ``1 / entries``.
    """
    encoder = CachingEncoder(tokenizer_file)
    get_encoder = broadcast_per_worker(docs_df.sparkSession, encoder)

    def summarize(texts: pa.Array) -> pa.Table:
        pieces = get_encoder().pretokens(texts)
        counts = pa.table(
            {"piece": pieces.distinct, "count": np.bincount(pieces.index)}
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(pieces.distinct), MAX_PIECE_LENGTH
        )
        return _select_heavy_hitters(entries, counts.filter(is_cacheable))

    texts_df = select_texts(docs_df).select("text")
    heavy_hitters = tree_aggregate(
        texts_df, summarize, partial(_merge_counts, entries), _EMPTY_PRETOKEN_COUNTS
    )
    return LengthTable(
        heavy_hitters.sort_by("count")["piece"].combine_chunks(), encoder
    )


def _merge_counts(entries: int, left: pa.Table, right: pa.Table) -> pa.Table:
    by_piece = pa.concat_tables([left, right]).group_by("piece", use_threads=False)
    counts = by_piece.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return _select_heavy_hitters(entries, counts)


def _select_heavy_hitters(entries: int, counts: pa.Table) -> pa.Table:
    values = counts["count"].to_numpy()
    if len(values) > entries:
        values = values - np.partition(values, -entries - 1)[-entries - 1]
    return pa.table({"piece": counts["piece"], "count": values}).filter(values > 0)


def _count_batch_tokens(
    table: LengthTable, encoder: CachingEncoder, texts: pa.Array
) -> pa.Array:
    pieces = encoder.pretokens(texts)
    lengths = table.lookup(pieces.distinct)
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = _encoded_lengths(encoder, pieces.distinct.take(misses))
    return pa.array(row_sums(lengths[pieces.index], pieces.bounds))


def _encoded_lengths(encoder: CachingEncoder, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.lookup(pretokens)).to_numpy() // UINT32.itemsize
