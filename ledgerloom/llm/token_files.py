"""Huffman-coded binary files of token ids, written and read by the executors.

A folder holds ``tokens-NNNNNN.huff`` files, in ascending order of ``doc_id``, and a Parquet
``index`` with one row per frame. The index is written last, so a folder without it is incomplete.
All numbers are little-endian::

    file    "LLHF0001", ids per block: u32, vocabulary size: u32, code length of each id: u8, frames
    frame   documents: u32, tokens: u64, stream bytes: u64, CRC-32 of the frame body: u32,
            doc_id of each document: i64, token count of each document: u32,
            bit offset of each block: u64, bit stream
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import select_texts_with_id
from ledgerloom.llm.huffman import HuffmanCode, compute_code_lengths
from ledgerloom.llm.ordering import with_prefix_sums
from ledgerloom.llm.ragged import lengths_to_bounds, from_binary, to_binary
from ledgerloom.llm.tasks import tree_aggregate, iter_slices
from ledgerloom.llm.tokenizing import UINT16, UINT32, CachingEncoder, tokenize
from ledgerloom.sources.filesystem import (
    exists,
    resolve_executor_filesystem,
    qualify_path,
)
from ledgerloom.sources.scratch import materialize

_MAGIC = b"LLHF0001"
_FILE_HEADER = "<8sII"
_FRAME_HEADER = "<IQQI"
_FRAME_SCHEMA = (
    "file string, byte_offset long, first_doc_id long, last_doc_id long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FRAMES_PER_TASK = 16


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them to a folder that must not exist.

    All files share one Huffman code, built from corpus-wide token frequencies. Each file holds
    about ``file_tokens`` tokens. A null or empty text is stored as just ``end_id``, long texts are
    not truncated, and duplicate rows are preserved. Rows with a null id cannot be ordered and are
    dropped. Empty input produces only an empty index.
    """
    spark = docs_df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    encoder = CachingEncoder(tokenizer_file)
    vocab_size = max(encoder.id_count, end_id + 1)
    id_type = UINT16 if vocab_size <= 1 << 16 else UINT32
    tokens_df = tokenize(
        select_texts_with_id(docs_df), encoder, end_id, id_type
    ).select("doc_id", "ids")
    tokens_df = materialize(tokens_df, "token-ids", compression="zstd")

    counts = tree_aggregate(
        tokens_df.select("ids"),
        lambda packed_ids: np.bincount(
            from_binary(packed_ids, id_type)[0], minlength=vocab_size
        ),
        np.add,
        np.zeros(vocab_size, np.int64),
    )
    code_lengths = compute_code_lengths(counts, max_code_bits)
    n_files = max(1, -(-int(counts.sum()) // file_tokens))
    sorted_df = tokens_df.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    write_partition = partial(
        _write_file, qualify_path(spark, folder), code_lengths, block_tokens, id_type
    )
    frames_df = materialize(
        sorted_df.mapInArrow(write_partition, _FRAME_SCHEMA), "token-frames"
    )

    index_df = with_prefix_sums(
        frames_df, ["first_doc_id", "byte_offset"], start=F.col("n_tokens")
    )
    index_df.drop("start_total").write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a folder of token files into ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids``.

    ``start`` is the document's global token offset. If ``doc_ids`` gives an inclusive (min, max)
    range, only the frames that overlap it are read. A corrupt frame raises an error.
    """
    index_df = spark.read.schema(f"{_FRAME_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    if doc_ids:
        min_id, max_id = doc_ids
        index_df = index_df.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index_df.count() // _FRAMES_PER_TASK
    )
    read_partition = partial(_read_frames, qualify_path(spark, folder))
    docs_df = index_df.repartition(n_partitions).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
    return docs_df.filter(F.col("doc_id").between(*doc_ids)) if doc_ids else docs_df


def _write_file(
    location: str,
    lengths: np.ndarray,
    block_tokens: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temporary file and rename it when complete, so retries are safe."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    code = HuffmanCode(lengths, block_tokens)
    fs, folder = resolve_executor_filesystem(location)
    fs.create_dir(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():06d}.huff"
    temp_path = f"{folder}/.{file_name}.{uuid4().hex}"
    frames = []
    with fs.open_output_stream(temp_path) as file:
        file.write(struct.pack(_FILE_HEADER, _MAGIC, block_tokens, len(lengths)))
        file.write(lengths.tobytes())
        for batch in chain([first_batch], batches):
            for row_slice in iter_slices(batch["ids"]):
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                ids, bounds = from_binary(batch["ids"][row_slice], id_type)
                frames.append(
                    {
                        "file": file_name,
                        "byte_offset": file.tell(),
                        "first_doc_id": doc_ids[0],
                        "last_doc_id": doc_ids[-1],
                        "n_tokens": len(ids),
                    }
                )
                file.write(_encode_frame(code, doc_ids, ids, bounds))
    fs.move(temp_path, f"{folder}/{file_name}")
    yield pa.RecordBatch.from_pylist(frames)


def _encode_frame(
    code: HuffmanCode, doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray
) -> bytes:
    stream, checkpoints = code.encode(ids)
    tables = (
        doc_ids.astype("<i8"),
        np.diff(bounds).astype("<u4"),
        checkpoints.astype("<u8"),
    )
    body = b"".join(table.tobytes() for table in tables) + stream
    return (
        struct.pack(
            _FRAME_HEADER, len(doc_ids), len(ids), len(stream), zlib.crc32(body)
        )
        + body
    )


def _read_frames(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_executor_filesystem(location)
    code = None
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{frame['file']}") as file:
            code = code or _read_code(file)
            file.seek(frame["byte_offset"])
            doc_ids, ids, bounds = _read_frame(file, code)
        columns = [
            doc_ids,
            frame["start"] + bounds[:-1],
            np.diff(bounds),
            to_binary(ids, bounds),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_header(file: pa.NativeFile, header_format: str) -> tuple:
    return struct.unpack(header_format, file.read(struct.calcsize(header_format)))


def _read_code(file: pa.NativeFile) -> HuffmanCode:
    magic, block_tokens, vocab_size = _read_header(file, _FILE_HEADER)
    if magic != _MAGIC:
        raise ValueError("This is not a token file.")
    return HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8), block_tokens)


def _read_frame(file: pa.NativeFile, code: HuffmanCode) -> tuple[np.ndarray, ...]:
    n_docs, n_tokens, stream_bytes, checksum = _read_header(file, _FRAME_HEADER)
    n_blocks = -(-n_tokens // code.block_tokens)
    body = file.read(12 * n_docs + 8 * n_blocks + stream_bytes)
    if zlib.crc32(body) != checksum:
        raise ValueError("A frame of a token file is damaged.")
    doc_ids = np.frombuffer(body, "<i8", n_docs)
    doc_lengths = np.frombuffer(body, "<u4", n_docs, offset=8 * n_docs)
    checkpoints = np.frombuffer(body, "<u8", n_blocks, offset=12 * n_docs)
    ids = code.decode(body[-stream_bytes:], checkpoints, n_tokens)
    return doc_ids, ids.astype(UINT32, copy=False), lengths_to_bounds(doc_lengths)
