"""Canonical, length-limited Huffman coding of token ids in independently decodable blocks."""

import numpy as np

# A codeword must fit in a byte-aligned 32-bit read, at any bit offset within the first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    Unused ids get length 0. When counts are tied, the smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    leaf_masks, weights = [], counts[:0]
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))

    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code, with codewords assigned in order of length and then token id.

    Bits are written most significant first. A checkpoint is the starting bit offset of a block of
    ``block_tokens`` ids.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._max_bits = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        spans = 1 << (self._max_bits - lengths[ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = np.cumsum(spans) - spans
        self._left_aligned <<= np.uint64(64 - self._max_bits)
        self._id_by_prefix = np.repeat(ids.astype(np.uint32), spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of token ids, returning the bitstream and block checkpoints."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code word.")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Align each codeword in a 64-bit window that begins at the 32-bit word where it starts.
        aligned_codes = self._left_aligned.take(ids) >> (bit_offsets & np.uint64(31))
        word_starts = np.arange(0, int(bit_offsets[-1]) + 1, 32, dtype=np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            aligned_codes, np.searchsorted(bit_offsets, word_starts)
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        n_bytes = (int(bit_offsets[-1]) + int(lengths[-1]) + 7) // 8
        return (
            words.astype(">u4").tobytes()[:n_bytes],
            bit_offsets[:: self.block_tokens],
        )

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        """Decode the first ``n_tokens`` ids from the blocks starting at ``checkpoints``.

        Decoding is vectorized across blocks, with one table lookup per id.
        """
        padded = stream + bytes(4 * self.block_tokens + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((min(self.block_tokens, n_tokens), len(bit_offsets)), np.uint32)
        for row in ids:
            bits = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(np.uint32)
            self._id_by_prefix.take(
                bits >> np.uint32(32 - self._max_bits), out=row, mode="clip"
            )
            bit_offsets += self.lengths.take(row)
        return ids.T.ravel()[:n_tokens]
