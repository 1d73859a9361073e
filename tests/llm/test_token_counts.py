"""Tests for cached tokenization and token counts against the tokenizers library on full texts."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm import tokenizing
from ledgerloom.llm.piece_table import PieceCache
from ledgerloom.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from ledgerloom.llm.token_counts import build_length_table, count_tokens
from ledgerloom.llm.tokenizing import CachingEncoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    library_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

FRAGMENTS = [*"×÷дŁ \n\t.,'!<|aZ0é\u0301\xa0\u2003\u3000中"]
FRAGMENTS += ["'s", "'ll", "<|endoftext|>", "  ", "word"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


@cache
def encoder_for(name):
    return CachingEncoder(tokenizer_path(name))


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TRICKY_TEXTS, max_size=6))
def test_pretokenization_and_caching_preserve_token_ids(name, texts):
    assert encode_per_text(encoder_for(name), texts) == [
        library_ids(name, text) for text in texts
    ]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_ENTRIES", 50)
    encoder = CachingEncoder(tokenizer_path(COUNTING_TOKENIZER))
    for seed, n_words in enumerate([30, 30, 200, 30, 30]):
        text = generate_text(seed, n_words)
        assert (
            encode_per_text(encoder, [text] * 2)
            == [library_ids(COUNTING_TOKENIZER, text)] * 2
        )
    first_pretokens, last_pretokens = (
        encoder.pretokens(pa.array([generate_text(seed, 30)])).distinct
        for seed in (0, 4)
    )
    assert (
        encoder._cache.get(first_pretokens).null_count > 25
        and encoder._cache.get(last_pretokens).null_count < 10
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab\0é", min_size=1, max_size=40), unique=True)))
def test_full_piece_cache_may_miss_but_never_returns_wrong_value(batches):
    piece_cache = PieceCache(capacity=8)
    for batch in batches:
        pieces = pa.array(batch, pa.string())
        values = [piece[::-1].encode() for piece in batch]
        piece_cache.put(pieces[::2], pa.array(values[::2], pa.binary()))
        for actual, expected in zip(
            piece_cache.get(pieces).to_pylist(), values, strict=True
        ):
            assert actual in (None, expected)


def test_context_dependent_tokenizer_falls_back_to_full_text(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoder = CachingEncoder(str(tmp_path / "spaced.json"))
    assert encode_per_text(encoder, ["One, two."]) == [
        tokenizer.encode("One, two.").ids
    ]


def test_counts_match_reference_tokenizer_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 2000) * 200]),
        (None, "no id"),
        (4, "a"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "n_tokens")
    result = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    assert collect_multiset(result) == Counter(
        (doc_id, len((text or "").encode()), len(library_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(result)


def test_length_table_contains_only_frequent_pretokens(spark):
    docs = create_documents_df(
        spark, [(n, f"{generate_text(n, 5)} qzqzq qzqzq qzqzq") for n in range(200)]
    )
    length_table = build_length_table(
        docs, tokenizer_path(COUNTING_TOKENIZER), entries=8
    )
    lengths = length_table.lookup(
        pa.array([" qzqzq", " unseen", " qzqzq\x00", " qzqzq" * 9])
    )
    assert lengths.tolist() == [
        len(library_ids(COUNTING_TOKENIZER, " qzqzq")),
        -1,
        -1,
        -1,
    ]


def test_empty_table_has_no_counts(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
