"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-document pooling.

Every word has a fixed, sparse index vector with a few +1 and -1 entries. Its word vector is the sum
of the index vectors of its context words across the corpus, so words in similar contexts get
similar vectors. Words are hashed into a fixed number of buckets, which caps the table at 8 MiB.
"""

from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.ragged import (
    split_texts,
    bounds_to_row_indices,
    splitmix64,
    to_list,
)
from ledgerloom.llm.tasks import tree_aggregate

NUM_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
POOLED_SIZE = 2 * EMBEDDING_DIM + 3

_CONTEXT_WINDOW = 2
# Coordinates of the two +1 and two -1 entries in each bucket's index vector.
_POSITIVE, _NEGATIVE = (
    (
        splitmix64(np.arange(1, 4 * NUM_BUCKETS + 1, dtype=np.uint64))
        % np.uint64(EMBEDDING_DIM)
    )
    .astype(np.uint8)
    .reshape(2, 2, NUM_BUCKETS)
)

_BLANK, _LETTER, _DIGIT, _SYMBOL, _CONTROL = range(5)
_BYTE_CLASSES = np.full(256, _CONTROL, np.uint8)
_BYTE_CLASSES[list(b" ")] = _BLANK
_BYTE_CLASSES[[*ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[list(digits.encode())] = _DIGIT
_BYTE_CLASSES[list(punctuation.encode())] = _SYMBOL


def train_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Train one unit vector per hash bucket on the full corpus. Unseen buckets get a zero vector.

    The sums are integers, so the result does not depend on how the documents are partitioned.
    """
    zero_value = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.int64)
    sums = tree_aggregate(
        select_texts(docs_df).select("text"), _compute_context_sums, np.add, zero_value
    ).astype(np.float64)
    # Remove the common component added by frequent context words, as it does not distinguish words.
    common_component = _l2_normalize(sums.sum(axis=0))
    return _l2_normalize(
        sums - np.outer(sums @ common_component, common_component)
    ).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus three statistics.

    The statistics are the logarithms of the word count, the mean occurrences per distinct bucket
    and the probability that two words share a bucket. A text with no words gets all zeros.
    """
    buckets, bounds = hash_words_to_buckets(texts)
    keys, counts = np.unique(
        bounds_to_row_indices(bounds) * NUM_BUCKETS + buckets, return_counts=True
    )
    key_bounds = np.searchsorted(keys, np.arange(len(bounds)) * NUM_BUCKETS)
    n_words = np.diff(bounds)
    n_distinct = np.diff(key_bounds)
    weights = (counts / np.repeat(n_words, n_distinct)).astype(np.float32)

    means = np.zeros((len(texts), EMBEDDING_DIM), np.float32)
    mean_squares = np.zeros_like(means)
    collision_probs = np.ones(len(texts))
    for row in np.flatnonzero(n_words):
        key_slice = slice(key_bounds[row], key_bounds[row + 1])
        word_vectors = vectors.take(keys[key_slice] % NUM_BUCKETS, axis=0)
        means[row], mean_squares[row] = weights[key_slice] @ word_vectors, weights[
            key_slice
        ] @ np.square(word_vectors)
        collision_probs[row] = weights[key_slice] @ weights[key_slice]
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    word_stats = np.column_stack(
        [n_words + 1, (n_words + 1) / (n_distinct + 1), collision_probs]
    )
    return np.hstack([means, std_devs, np.log(word_stats)], dtype=np.float32)


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all words as a flat array, plus the per-text offsets.

    A word is a run of one character class: letters, digits, symbols or control characters such as
    newlines. Case is preserved because it is a strong quality signal.
    """

    def is_word_start(data: np.ndarray) -> np.ndarray:
        byte_classes = _BYTE_CLASSES.take(data)
        return (byte_classes[1:] != byte_classes[:-1]) & (byte_classes[1:] != _BLANK)

    pieces = split_texts(pc.ascii_ltrim(texts, " "), is_word_start)
    words = to_list(pc.ascii_rtrim(pieces.distinct, " ").cast(pa.binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return (hashes % np.uint64(NUM_BUCKETS)).astype(np.int64)[
        pieces.index
    ], pieces.bounds


def _compute_context_sums(texts: pa.Array) -> np.ndarray:
    buckets, bounds = hash_words_to_buckets(texts)
    rows = bounds_to_row_indices(bounds)
    pairs = [
        (buckets[:-gap] * NUM_BUCKETS + buckets[gap:])[
            rows[:-gap] == rows[gap:]
        ].astype(np.int32)
        for gap in range(1, _CONTEXT_WINDOW + 1)
    ]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    left, right = np.divmod(pairs.astype(np.int64), NUM_BUCKETS)

    sums = np.zeros(NUM_BUCKETS * EMBEDDING_DIM, np.int64)
    for word, context_word in ((left, right), (right, left)):
        row_offset = word * EMBEDDING_DIM
        for positive, negative in zip(_POSITIVE, _NEGATIVE):
            np.add.at(sums, row_offset + positive.take(context_word), counts)
            np.subtract.at(sums, row_offset + negative.take(context_word), counts)
    return sums.reshape(NUM_BUCKETS, EMBEDDING_DIM)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-6)
