"""Build a prefix-filtering index with the join keys needed to find all similar documents.

The keys come from a document's rarest shingles, so each document needs the corpus-wide frequency
of its shingles. Documents are hash-partitioned into chunks, and shingles into buckets. Each chunk
sends each bucket one packed request row of distinct shingles, and the bucket responds with one
byte per shingle. Even a very common shingle therefore costs at most one entry per chunk.

An entry takes about five bytes. Beyond a terabyte of text, rows shrink towards one entry each;
increase ``chunk_bytes`` to compensate. Chunk assignment depends only on document ids, so retried
tasks produce the same requests.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from ledgerloom.llm.corpus import select_texts_with_id
from ledgerloom.llm.ragged import from_binary, to_binary
from ledgerloom.llm.shingles import (
    can_match_larger_set,
    quantize_frequencies,
    compute_prefix_signatures,
    build_shingle_sets,
)
from ledgerloom.sources.scratch import materialize

_FREQUENCY_REQUEST_SCHEMA = "bucket int, asker int, keys binary, counts binary"
_FREQUENCY_RESPONSE_SCHEMA = "asker int, bucket int, levels binary"
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signatures": pa.list_(pa.int64()),
        "leads": pa.bool_(),
        "text": pa.string(),
    }
)


def build_prefix_index(
    docs: DataFrame, shingle_words: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Materialize one index row per id with ``doc_id``, ``n_shingles`` and the join columns.

    The join columns are null for documents with too many unique shingles to match any other,
    which is the common case. The rest have a ``digest`` of their shingle set. The first document
    with each digest in a chunk also has ``signatures``, ``text`` and ``leads``, which indicates
    whether it can be the smaller document in a similar pair.
    """
    texts = select_texts_with_id(docs)
    row_bytes = F.octet_length("text") + 64
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = n_partitions * (total_bytes // (n_partitions * chunk_bytes) + 1)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_partitions, key).groupBy(key)

    def build_requests(chunk: pa.Table) -> pa.Table:
        return _build_frequency_requests(chunk, shingle_words, n_buckets=n_chunks)

    def index_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _index_chunk(chunk, responses, shingle_words, threshold)

    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)).cast("int")
    chunks = repartition_and_group(texts.withColumn("chunk", chunk_id), "chunk")
    buckets = repartition_and_group(
        chunks.applyInArrow(build_requests, _FREQUENCY_REQUEST_SCHEMA), "bucket"
    )
    responses = repartition_and_group(
        buckets.applyInArrow(_build_frequency_responses, _FREQUENCY_RESPONSE_SCHEMA),
        "asker",
    )
    index = chunks.cogroup(responses).applyInArrow(
        index_chunk, from_arrow_schema(_INDEX_SCHEMA)
    )
    return materialize(index, "prefix-index")


def _deduplicate_chunk(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "descending")])
    _, first_indices = np.unique(chunk["doc_id"].to_numpy(), return_index=True)
    return chunk if len(first_indices) == len(chunk) else chunk.take(first_indices)


def _build_frequency_requests(
    chunk: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    """Build one frequency request per bucket for the chunk's distinct shingles.

    The high 32 bits of a shingle hash select its bucket, and the low 32 bits are its key there.
    Shingles that collide on both are counted together, which can add candidates but never drop any.
    """
    shingles, _ = build_shingle_sets(_deduplicate_chunk(chunk)["text"], shingle_words)
    distinct, counts = np.unique(shingles, return_counts=True)
    buckets = (
        (distinct >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int32)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    bounds = np.append(starts, len(buckets))
    return pa.table(
        {
            "bucket": buckets[starts],
            "asker": np.full(len(starts), chunk["chunk"][0].as_py(), np.int32),
            "keys": to_binary(distinct.astype(np.uint32), bounds),
            "counts": to_binary(np.minimum(counts, 255).astype(np.uint8), bounds),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    keys, bounds = from_binary(questions["keys"], np.uint32)
    counts, _ = from_binary(questions["counts"], np.uint8)
    _, inverse_indices = np.unique(keys, return_inverse=True)
    levels = quantize_frequencies(np.bincount(inverse_indices, counts))[inverse_indices]
    return questions.select(["asker", "bucket"]).append_column(
        "levels", to_binary(levels, bounds)
    )


def _index_chunk(
    chunk: pa.Table, responses: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    chunk = _deduplicate_chunk(chunk)
    shingles, bounds = build_shingle_sets(chunk["text"], shingle_words)
    levels, _ = from_binary(responses.sort_by("bucket")["levels"], np.uint8)
    levels = levels[np.unique(shingles, return_inverse=True)[1]]

    digests, signatures, can_match_larger, text_indices = (
        [None] * len(chunk) for _ in range(4)
    )
    seen_digests = set()
    for row in range(len(chunk)):
        doc_slice = slice(bounds[row], bounds[row + 1])
        keys = compute_prefix_signatures(
            shingles[doc_slice], levels[doc_slice], threshold
        )
        if len(keys):
            digests[row] = xxh3_128_digest(shingles[doc_slice].tobytes())
            if digests[row] not in seen_digests:
                seen_digests.add(digests[row])
                signatures[row], text_indices[row] = keys.view(np.int64), row
                can_match_larger[row] = can_match_larger_set(
                    levels[doc_slice], threshold
                )
    texts = chunk["text"].take(pa.array(text_indices, pa.int64()))
    columns = [
        chunk["doc_id"],
        np.diff(bounds),
        digests,
        signatures,
        can_match_larger,
        texts,
    ]
    return pa.table(columns, schema=_INDEX_SCHEMA)
