"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.definitions import EXACT_DUPLICATES_SQL, JACCARD_GROUPS_SQL
from ledgerloom.llm.packing import assemble_sequences
from ledgerloom.sources.scratch import materialize
from tests.llm.support import (
    collect_multiset,
    create_df,
    library_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    queries.jaccard_groups,
    queries.exact_dedup,
    queries.vector_packing,
    queries.quality_scores,
    queries.hilbert_shards,
    queries.language_id,
    queries.token_counts,
    queries.decontamination,
    queries.url_verdicts,
    queries.huffman_token_files,
]


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="module")
def column(data_dir):
    """Return a function that reads a sample table column into a dict keyed by the first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, data_dir).collect()) for q in QUERIES
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def token_ids(column):
    encode = partial(library_ids, queries.TRAINING_TOKENIZER)
    texts = column("documents", "text")
    return {
        doc_id: np.array([*encode(text), 2], "<u4")
        for doc_id, text in sorted(texts.items())
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, EXACT_DUPLICATES_SQL),
        (queries.jaccard_groups, JACCARD_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_queries_match_reference_sql(rows_of, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(statement)
        assert list(rows_of(query)[0].asDict()) == expected.columns
        assert_same_rows(rows_of(query), expected.fetchall())


def test_packing_covers_all_tokens_with_little_padding(rows_of, token_ids):
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for row in sorted(rows_of(queries.vector_packing)):
        ids = token_ids[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_lengths[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
        doc_lengths[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_token_files_round_trip_reference_token_ids(rows_of, token_ids):
    starts = np.cumsum([0, *map(len, token_ids.values())])
    assert sorted(rows_of(queries.huffman_token_files)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for start, (doc_id, ids) in zip(starts, token_ids.items())
    ]


def test_token_counts_match_reference_tokenizer(rows_of, column):
    expected = []
    for doc_id, text in column("documents", "text").items():
        n_tokens = len(library_ids(queries.COUNTING_TOKENIZER, text))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024))
    assert_same_rows(rows_of(queries.token_counts), expected)


@pytest.mark.parametrize(
    "query, output, truth, fold, least",
    [
        (queries.language_id, "lang_pred", ("documents", "lang"), (2, 4), 0.98),
        (queries.quality_scores, "predicted", ("labels", "quality"), (0, 5), 0.95),
    ],
    ids=["language", "quality"],
)
def test_held_out_accuracy(rows_of, column, query, output, truth, fold, least):
    rows, truth = rows_of(query), column(*truth)
    assert len(rows) == len(column("documents", "lang"))
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % fold[1] == fold[0]) for r in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and truth.get(row.doc_id) is not None
    ]
    assert np.mean([row[output] == truth[row.doc_id] for row in eval_rows]) >= least


def test_shards_are_balanced_with_correct_document_metadata(rows_of, column):
    rows = rows_of(queries.hilbert_shards)
    texts = {
        key: (text or "").encode() for key, text in column("documents", "text").items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_flags_exactly_the_documents_containing_benchmark_items(rows_of, column):
    texts, items = (
        {
            key: " ".join(text.lower().split())
            for key, text in column(table, "text").items()
        }
        for table in ("documents", "benchmark")
    )
    expected_ids = {
        key
        for key, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert expected_ids
    assert expected_ids == {
        row.doc_id for row in rows_of(queries.decontamination) if row.contaminated
    }


def test_every_page_gets_a_verdict(rows_of, column):
    rows = rows_of(queries.url_verdicts)
    urls = column("pages", "url")
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(row.host + row.path.lower() in urls[row.page_id].lower() for row in rows)
    assert {row.verdict for row in rows} == {"allow", "block"}


@pytest.fixture
def planted(spark, folder):
    """Write a corpus with rows for each filter to drop and edge-case rows that must be retained."""
    item = generate_text(100, 30)
    original = generate_text(101, 200)
    texts = {n: generate_text(n, 60) for n in range(20)} | {
        20: None,
        21: "",
        22: "1234 5678",
        23: "быстрый рыжий лис прыгает через ленивую собаку каждый вечер у реки",
        30: original.upper(),
        31: original,
        32: f"{original} kaka",
        40: f"{generate_text(102, 50)} {item}",
        50: generate_text(103, 30_000),
    }
    rows = [
        (n, text, "ka" if n < 20 else None, None, None) for n, text in texts.items()
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, rows[0], (None, generate_text(104, 60), None, None, None)],
    )
    docs = with_conflicting_columns(
        docs, "kept", "rejected", "component_id", "contaminated", "ids"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_df(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_filter_stage_drops_only_expected_rows(spark, planted, folder):
    docs, dropped_ids = planted, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder), name)
        assert filtered_df.columns == planted.columns and not collect_multiset(
            filtered_df
        ) - collect_multiset(docs)
        dropped_ids[name] = sorted(
            row[0]
            for row in (
                collect_multiset(docs) - collect_multiset(filtered_df)
            ).elements()
        )
        docs = filtered_df
    assert dropped_ids == {
        "language_id": [20, 21, 22, 23],
        "exact_dedup": [0, 30],
        "near_dedup": [32],
        "decontamination": [40],
    }


def test_pipeline_packs_documents_that_pass_filters(spark, planted, folder):
    packed_df = corpus_pipeline.run(spark, folder).filter("start = 0")
    assert collect_multiset(packed_df, "doc_id") == Counter(
        zip([*range(20), 31, 50, None])
    )


def test_assembled_sequences_preserve_all_tokens(spark, folder):
    texts = {1: generate_text(1, 60), 2: generate_text(2, 6000), 3: None}
    docs = create_df(spark, DOCUMENT_SCHEMA, texts.items())
    packed_df = materialize(corpus_pipeline.pack(spark, docs, folder), "packing")
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in packed_df.collect())
    pieces = sorted(
        (
            segment.doc_id,
            segment.start,
            unpack_token_ids(sequence.ids)[
                segment.offset : segment.offset + segment.length
            ],
        )
        for sequence in assemble_sequences(packed_df, queries.SEQUENCE_LIMITS).collect()
        for segment in sequence.segments
    )
    for doc_id, text in texts.items():
        actual = [
            token
            for piece_doc_id, _, ids in pieces
            if piece_doc_id == doc_id
            for token in ids
        ]
        assert actual == [
            *library_ids(queries.TRAINING_TOKENIZER, text),
            queries.END_ID,
        ]


def test_pipeline_handles_empty_tables(spark, folder):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id long, text string", []).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
