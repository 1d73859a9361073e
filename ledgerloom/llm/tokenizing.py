"""Cached tokenization that produces exactly the same ids as the ``tokenizers`` library.

A BPE tokenizer first splits a text into pre-tokens (words, numbers, runs of punctuation) and never
merges across them. A text can therefore be split at those boundaries, with each distinct piece
encoded once and cached, which is many times faster than encoding the full text.
"""

import os
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerloom.llm.corpus import select_texts
from ledgerloom.llm.piece_table import PieceCache
from ledgerloom.llm.ragged import Pieces, split_texts, from_binary, to_binary, to_list
from ledgerloom.llm.tasks import broadcast_per_worker, iter_slices

UINT16, UINT32 = np.dtype("<u2"), np.dtype("<u4")

# Bit flags that classify UTF-8 bytes for boundary detection.
_ALPHANUMERIC = 1
_ENDS_WORD = 2
_STARTS_WORD = 4
_VISIBLE = 8
_LEADS_LETTER = 16
# Every non-ASCII whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
# Lead bytes of two-byte Latin and Cyrillic letters. The only non-letters they start are × and ÷.
_LETTER_LEADS = [0xC3, 0xC4, 0xC5, 0xD0, 0xD1]
_SIGN_ENDINGS = (0x97, 0xB7)
_BYTE_FLAGS = np.zeros(256, np.uint8)
_BYTE_FLAGS[list((ascii_letters + digits).encode())] |= _ALPHANUMERIC | _STARTS_WORD
_BYTE_FLAGS[list(b" \n.,;:!?")] |= _ENDS_WORD
_BYTE_FLAGS[list(set(range(0xC0, 0x100)) - _WHITE_SPACE_LEAD_BYTES)] |= _STARTS_WORD
_BYTE_FLAGS[ord("!") : ord("~") + 1] |= _VISIBLE
_BYTE_FLAGS[_LETTER_LEADS] |= _LEADS_LETTER
# Covers every boundary type, to detect tokenizers whose output changes when a text is split.
_PROBE_TEXT = (
    "It's one of the 1,024.50 U.S. cases,\n\nand  so on...\nÉté: да, 中文 x; yes!? No\n"
)

# A full cache uses up to 75 MB per worker.
_CACHE_ENTRIES = 1_250_000
_PIECES_PER_CALL = 512


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {file_name}."
        )
    return os.path.join(folder, file_name)


class CachingEncoder:
    """A tokenizer with a bounded pre-token cache. Each worker gets its own copy.

    Splitting is disabled if a probe text shows that it would change the token ids.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: PieceCache | None = None
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(
            f"a {token} b{token}c\n{token}\nd " for token in added_tokens
        )
        pieces = split_texts(pa.array([probe]), _is_pretoken_boundary)
        encoded_pieces = to_list(self._encode(pieces.distinct.take(pieces.index)))
        self._may_cut = (
            b"".join(encoded_pieces) == self._encode(pa.array([probe]))[0].as_py()
        )

    def pretokens(self, texts: pa.Array) -> Pieces:
        """Split texts at the pre-token boundaries that are unambiguous from the bytes alone."""
        return split_texts(
            texts, _is_pretoken_boundary if self._may_cut else lambda data: False
        )

    def lookup(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed uint32 binary, encoding and caching any misses."""
        self._cache = self._cache or PieceCache(_CACHE_ENTRIES)
        cached_ids = self._cache.get(pieces)
        misses = pieces.filter(cached_ids.is_null())
        if not len(misses):
            return cached_ids
        batch_starts = range(0, len(misses), _PIECES_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._encode(misses[start : start + _PIECES_PER_CALL])
                for start in batch_starts
            ]
        )
        self._cache.put(misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, plus the per-text offsets."""
        pieces = self.pretokens(texts)
        ids, piece_bounds = from_binary(
            self.lookup(pieces.distinct).take(pieces.index), UINT32
        )
        return ids, piece_bounds[pieces.bounds]

    def _encode(self, pieces: pa.Array) -> pa.Array:
        words = to_list(pieces)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return to_binary(np.array(encoding.ids, UINT32), bounds)


def tokenize(
    docs_df: DataFrame, encoder: CachingEncoder, end_id: int, id_type: np.dtype = UINT32
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` (packed as ``id_type``) for each input row.

    Every document ends with ``end_id``, so a null or empty text has one token.
    """
    get_encoder = broadcast_per_worker(docs_df.sparkSession, encoder)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, bounds = get_encoder().encode(batch["text"][row_slice])
                ids = np.insert(ids.astype(id_type, copy=False), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                columns = [
                    batch["doc_id"][row_slice],
                    np.diff(bounds),
                    to_binary(ids, bounds),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return select_texts(docs_df).mapInArrow(
        encode_partition, "doc_id long, n_tokens long, ids binary"
    )


def _is_pretoken_boundary(data: np.ndarray) -> np.ndarray:
    """Mark boundaries after a word, before a word's leading space and after a single newline."""
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS.tobytes()), np.uint8)
    in_word = flags & _ALPHANUMERIC > 0
    starts_word = flags[2:] & _STARTS_WORD > 0
    is_sign = (data[1:] == _SIGN_ENDINGS[0]) | (data[1:] == _SIGN_ENDINGS[1])
    in_word[1:] |= (flags[:-1] & _LEADS_LETTER > 0) & ~is_sign
    is_boundary = in_word[:-1] & (flags[1:] & _ENDS_WORD > 0)
    is_boundary[:-1] |= (data[1:-1] == ord(" ")) & starts_word
    is_boundary[1:] |= (
        (flags[:-2] & _VISIBLE > 0) & (data[1:-1] == ord("\n")) & starts_word
    )
    return is_boundary
