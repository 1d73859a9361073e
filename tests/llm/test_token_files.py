"""Test Huffman coding against brute force, and token files with exact round trips."""

from itertools import accumulate, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from ledgerloom.llm import token_files
from ledgerloom.llm.huffman import HuffmanCode, compute_code_lengths
from ledgerloom.llm.queries import TRAINING_TOKENIZER
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)


def write(spark, rows, folder, **options):
    docs = with_conflicting_columns(create_documents_df(spark, rows), "ids")
    write_token_files(docs, folder, tokenizer_path(TRAINING_TOKENIZER), 2, **options)


def read(spark, folder, **options):
    rows = read_token_files(spark, folder, **options).collect()
    return sorted(
        (row.start, row.doc_id, row.n_tokens, unpack_token_ids(row.ids)) for row in rows
    )


def expected_stored_rows(rows):
    ids = sorted(
        (doc_id, [*library_ids(TRAINING_TOKENIZER, text), 2]) for doc_id, text in rows
    )
    starts = accumulate((len(tokens) for _, tokens in ids), initial=0)
    return [
        (start, doc_id, len(tokens), tokens)
        for start, (doc_id, tokens) in zip(starts, ids)
    ]


@settings(deadline=None, database=None)
@given(
    counts=st.lists(st.integers(1, 1000), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    valid_lengths = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.tolist() in valid_lengths.tolist()
    assert np.dot(lengths, counts) == (valid_lengths @ counts).min()


def test_code_words_are_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8), block_tokens=2)
    stream, checkpoints = code.encode(np.array([2, 4, 0, 3]))
    assert (stream, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )
    with pytest.raises(ValueError, match="no code word"):
        code.encode(np.array([1]))
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 39), min_size=1), block_tokens=st.integers(1, 9))
def test_blocks_decode_independently(ids, block_tokens):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 17), block_tokens)
    assert code.lengths.max() == 17
    stream, checkpoints = code.encode(np.array(ids))
    assert code.decode(stream, checkpoints, len(ids)).tolist() == ids
    last_block = ids[(len(checkpoints) - 1) * block_tokens :]
    byte_offset = int(checkpoints[-1]) // 8
    masked_stream = bytes(byte_offset) + stream[byte_offset:]
    assert (
        code.decode(masked_stream, checkpoints[-1:], len(last_block)).tolist()
        == last_block
    )


def test_round_trip_preserves_all_documents_in_id_order(spark, tmp_path):
    folder = str(tmp_path / "für later")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 2000) * 250,
        *(generate_text(n, 50) for n in range(40)),
    ]
    rows = [(1000 - 37 * n, text) for n, text in enumerate(texts)]
    rows += rows[-2:]
    write(spark, [*rows, (None, "no id")], folder, file_tokens=300_000)

    expected = expected_stored_rows(rows)
    assert read(spark, folder) == expected
    assert read(spark, folder, doc_ids=(0, 100)) == [
        row for row in expected if 0 <= row[1] <= 100
    ]
    sizes = [file.stat().st_size for file in Path(folder).glob("*.huff")]
    assert len(sizes) > 2 and sum(sizes) < 1.5 * sum(row[2] for row in expected)


def test_task_retry_after_write_does_not_duplicate_file(spark, folder):
    write_file = token_files._write_file

    def fail_on_first_attempt(*args):
        frames = list(write_file(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        yield from frames

    rows = [(1, None), (2, "")]
    with patch.object(token_files, "_write_file", fail_on_first_attempt):
        write(spark, rows, folder)
    assert sorted(path.name for path in Path(folder).iterdir()) == [
        "index",
        "tokens-000000.huff",
    ]
    assert read(spark, folder) == [(0, 1, 1, [2]), (1, 2, 1, [2])]


def test_read_detects_file_corruption(spark, folder):
    write(spark, [(1, generate_text(1, 100))], folder)
    (file,) = Path(folder).glob("*.huff")
    content = bytearray(file.read_bytes())
    # Flip one bit to simulate corruption.
    content[-5] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read(spark, folder)


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, folder):
    write(spark, [], folder)
    assert read(spark, folder) == []
    with pytest.raises(FileExistsError):
        write(spark, [(1, "a")], folder)
