"""Ragged arrays stored as flat NumPy arrays, with conversions to and from Arrow.

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Pieces(NamedTuple):
    """Dictionary-encoded text pieces. ``index`` points into ``distinct``, and ``bounds`` into ``index``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(values)[bounds])


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split rows into contiguous batches, each smaller than ``limit`` plus its first row's size."""
    batch_ids = np.cumsum(sizes + 1, dtype=np.int64) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row as one binary value, which Spark transfers much faster than a numeric array."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a binary or string array, which must have no nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list(strings: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_texts(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> Pieces:
    """Split texts into non-empty pieces without dropping any bytes.

    ``is_boundary`` takes UTF-8 bytes and returns a mask indicating, for each byte after the first,
    whether it starts a new piece. It must not split a multi-byte character.
    """
    data, text_bounds = from_binary(texts, np.uint8)
    is_piece_start = np.zeros(len(data) + 1, bool)
    is_piece_start[1:-1] = is_boundary(data)
    is_piece_start[text_bounds] = True
    starts = np.flatnonzero(is_piece_start)
    encoded = to_binary(data, starts).view(pa.string()).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
