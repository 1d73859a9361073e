"""Word shingle sets as 64-bit hashes, with per-batch prefix filtering and Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.ragged import (
    lengths_to_bounds,
    bounds_to_row_indices,
    splitmix64,
    to_list,
)

# Shingles are indexed singly up to document frequency 32, in pairs up to 1024, then in triples.
FREQUENCY_CLASS_LIMITS = (32, 1024)

_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array, plus the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``n_words`` words produces one shingle, and a text with no words produces none.
    """
    word_hashes, bounds = _hash_words(texts.cast(pa.large_string()).combine_chunks())
    # Zero-pad each text so that shingles never span texts and short texts still fill a shingle.
    padded = np.insert(word_hashes, np.repeat(bounds[1:], n_words - 1), 0)
    n_windows = max(len(padded) - n_words + 1, 0)
    shingles = np.zeros(n_windows, np.uint64)
    for offset in range(n_words):
        shingles = splitmix64(shingles + padded[offset : offset + n_windows])

    counts = np.diff(bounds)
    counts = np.maximum(counts - n_words + 1, np.minimum(counts, 1))
    starts = bounds[:-1] + np.arange(len(counts)) * (n_words - 1)
    sorted_shingles = [
        np.sort(shingles[start:stop]) for start, stop in zip(starts, starts + counts)
    ]
    shingles, bounds = np.concatenate(
        [shingles[:0], *sorted_shingles]
    ), lengths_to_bounds(counts)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to one byte: exact if rare, then four levels per doubling."""
    max_exact = FREQUENCY_CLASS_LIMITS[0]
    levels = np.minimum(frequencies, max_exact).astype(np.uint8)
    is_frequent = frequencies > max_exact
    levels[is_frequent] += np.ceil(
        4 * np.log2(frequencies[is_frequent] / max_exact)
    ).astype(np.uint8)
    return levels


_CLASS_LEVELS = quantize_frequencies(np.array(FREQUENCY_CLASS_LIMITS))


def compute_prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return signatures such that any two sets meeting the similarity threshold share at least one.

    Implements the partitioned k-wise scheme of Wang et al. (2016). Shingles are sorted by ascending
    frequency, and each frequency class is hash-partitioned into groups. A signature combines ``k``
    shingles from one group, where ``k`` is 1 for the rare class. To miss every signature of a group
    with ``n`` shingles, another set must lack ``n - k + 1`` of them. The prefix is therefore
    extended until that total exceeds the number of shingles a similar set can lack.

    Larger sets use more groups to limit the number of combinations. Two sets match at the scale of
    the smaller one, so a set just above a power of two emits signatures for two scales. Shingles
    unique to one document count toward the prefix but produce no signature.
    """
    size = len(shingles)
    min_overlap = ceil(threshold * size)
    required_coverage = size - min_overlap + 1 - np.count_nonzero(levels == 1)
    if not size or required_coverage <= 0:
        return shingles[:0]
    order = np.argsort(levels, kind="stable")[np.count_nonzero(levels == 1) :]
    shingles = shingles[order]
    arities = np.searchsorted(_CLASS_LEVELS, levels[order]) + 1

    signatures = []
    for scale in range(min_overlap.bit_length(), size.bit_length() + 1):
        # Up to three shingles add no coverage per pair group and triple group combined. This group
        # count always leaves enough shingles to reach the required coverage.
        n_groups = (ceil(threshold * 2 ** (scale - 1)) - 1) // 3
        salted_hashes = splitmix64(shingles + np.uint64(scale))
        if not n_groups or arities[required_coverage - 1] == 1:
            signatures.append(salted_hashes[:required_coverage])
            continue
        groups = arities * n_groups + (shingles % np.uint64(n_groups)).astype(np.int64)
        group_order = np.argsort(groups, kind="stable")
        sorted_groups = groups[group_order]
        ranks = np.arange(len(groups)) - np.searchsorted(sorted_groups, sorted_groups)
        prefix_end = np.sort(group_order[ranks >= arities[group_order] - 1])[
            required_coverage - 1
        ]
        prefix = group_order[group_order <= prefix_end]
        signatures += _sum_combinations(
            salted_hashes[prefix], groups[prefix], arities[prefix]
        )
    return np.concatenate(signatures)


def can_match_larger_set(levels: np.ndarray, threshold: Fraction) -> bool:
    """Return whether a set has enough shared shingles to match a set of equal or greater size."""
    return int(np.count_nonzero(levels > 1)) * (1 + threshold) >= 2 * threshold * len(
        levels
    )


def compute_similarity_mask(
    shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity meets the threshold.

    Sets must be non-empty. Overlaps are computed by multiplying a binary incidence matrix of the
    shared shingles in blocks of bounded size. The threshold comparison uses integer arithmetic.
    """
    sizes = np.diff(bounds)
    order = np.argsort(shingles)
    equals_next = shingles[order[1:]] == shingles[order[:-1]]
    equals_previous = np.append(False, equals_next)
    is_shared = equals_previous | np.append(equals_next, False)
    rows = bounds_to_row_indices(bounds)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    n_columns = columns.max(initial=0) + 1
    width = min(n_columns, _MAX_MATRIX_CELLS // len(sizes) + 1)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, stop in pairwise(
        np.searchsorted(columns, range(0, n_columns + width, width))
    ):
        block = np.zeros((len(sizes), width), np.float32)
        block[rows[start:stop], columns[start:stop] % width] = 1
        overlaps += (block @ block.T).astype(np.int64)
    unions = sizes[:, None] + sizes - overlaps
    return threshold.denominator * overlaps >= threshold.numerator * unions


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct_words = to_list(encoded.dictionary)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_bounds(is_word)[word_lists.offsets.to_numpy()],
    )


def _sum_combinations(
    values: np.ndarray, groups: np.ndarray, arities: np.ndarray
) -> list[np.ndarray]:
    """Sum every k-combination within each group, where k is its arity. Groups must be sorted."""
    group_ends = np.searchsorted(groups, groups, side="right")
    last_idx = np.arange(len(values))
    sums = values
    sums_by_arity = []
    while len(last_idx):
        is_complete = arities[last_idx] == len(sums_by_arity) + 1
        sums_by_arity.append(sums[is_complete])
        last_idx = last_idx[~is_complete]
        sums = sums[~is_complete]
        child_bounds = lengths_to_bounds(group_ends[last_idx] - last_idx - 1)
        parent_idx = bounds_to_row_indices(child_bounds)
        last_idx = (
            last_idx[parent_idx]
            + 1
            + np.arange(len(parent_idx))
            - child_bounds[parent_idx]
        )
        sums = sums[parent_idx] + values[last_idx]
    return sums_by_arity
