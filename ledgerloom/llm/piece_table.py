"""A compact hash table that maps short strings to bytes, with vectorized batch lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.ragged import from_binary, splitmix64

MAX_PIECE_LENGTH = 64

_SLOTS_PER_ENTRY = 3
_TYPICAL_VALUE_BYTES = 20


class _BinaryBuffer:
    """A preallocated, appendable binary array. Index 0 holds an empty sentinel value."""

    def __init__(self, capacity: int):
        self._data = np.zeros(capacity * _TYPICAL_VALUE_BYTES, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self.count = 1

    def room_for(self, values: pa.Array) -> int:
        """Return how many of the leading values fit in the remaining capacity."""
        ends = self._offsets[self.count] + np.cumsum(
            pc.binary_length(values).to_numpy(), dtype=int
        )
        return min(
            np.count_nonzero(ends <= len(self._data)),
            len(self._offsets) - self.count - 1,
        )

    def extend(self, values: pa.Array) -> None:
        data, bounds = from_binary(values, np.uint8)
        used_bytes = self._offsets[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(bounds)] = used_bytes + bounds
        self.count += len(values)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


class PieceCache:
    """A direct-mapped cache of up to ``capacity`` non-empty pieces.

    Uses at most 60 bytes per entry, a third of what a dict needs. Lookups compare the full key,
    so there are no false hits, but entries may be evicted: a new entry overwrites an older one in
    the same slot, and the cache is cleared when full.
    """

    def __init__(self, capacity: int):
        self._slots = np.zeros(capacity * _SLOTS_PER_ENTRY + 1, np.int32)
        self._keys = _BinaryBuffer(capacity)
        self._values = _BinaryBuffer(capacity)

    def get(self, pieces: pa.Array) -> pa.Array:
        """Return the cached value for each piece, or null on a cache miss."""
        entries = self._slots[self._slots_of(pieces)]
        is_miss = pc.not_equal(self._keys.take(entries), pieces.cast(pa.binary()))
        return self._values.take(
            pa.array(entries, mask=is_miss.to_numpy(zero_copy_only=False))
        )

    def put(self, pieces: pa.Array, values: pa.Array) -> None:
        """Cache as many pieces as fit, skipping those longer than `MAX_PIECE_LENGTH` bytes."""
        is_cacheable = pc.less_equal(pc.binary_length(pieces), MAX_PIECE_LENGTH)
        pieces = pieces.filter(is_cacheable)
        values = values.filter(is_cacheable)
        if self._room_for(pieces, values) < len(pieces):
            self._slots[:] = 0
            self._keys.count = self._values.count = 1
        n_to_insert = self._room_for(pieces, values)
        self._slots[self._slots_of(pieces[:n_to_insert])] = (
            self._keys.count + np.arange(n_to_insert)
        )
        self._keys.extend(pieces[:n_to_insert])
        self._values.extend(values[:n_to_insert])

    def _room_for(self, pieces: pa.Array, values: pa.Array) -> int:
        return min(self._keys.room_for(pieces), self._values.room_for(values))

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        """Compute each piece's slot by hashing its length and its first and last eight bytes."""
        data, bounds = from_binary(pieces, np.uint8)
        words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
        lengths = np.diff(bounds)
        excess_bits = (8 * np.clip(8 - lengths, 0, 7)).astype(np.uint64)
        prefixes = words[bounds[:-1]] << excess_bits
        suffixes = words[np.maximum(bounds[1:] - 8, bounds[:-1])] << excess_bits
        hashes = splitmix64(splitmix64(prefixes + lengths.astype(np.uint64)) + suffixes)
        return (hashes % np.uint64(len(self._slots))).astype(np.intp)
