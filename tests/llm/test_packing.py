"""Tests that sequence packing keeps each token once, respects limits and adds little padding."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    dot_product_fit,
    pack_pieces,
)
from ledgerloom.llm.queries import TRAINING_TOKENIZER, build_packing_plan
from ledgerloom.llm.tokenizing import CachingEncoder, tokenize, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    create_df,
    library_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "doc_id long, ids binary, answers array<struct<start: int, stop: int>>"


def fit(items, limits):
    """Bin-pack (token count, loss token count) items and return their bin IDs and offsets."""
    return dot_product_fit(
        np.array([(tokens, 1, loss_tokens) for tokens, loss_tokens in items]).T, limits
    )


@settings(deadline=None, database=None)
@given(items=st.lists(st.tuples(st.integers(1, 20), st.integers(0, 12)), min_size=1))
def test_bins_respect_all_limits_and_have_contiguous_offsets(items):
    bins = defaultdict(list)
    for item, bin_id, offset in zip(items, *fit(items, SequenceLimits(20, 3, 12))):
        bins[bin_id].append((offset, *item))
    for bin_items in bins.values():
        offsets, tokens, loss_tokens = zip(*sorted(bin_items))
        assert sum(tokens) <= 20 and len(bin_items) <= 3 and sum(loss_tokens) <= 12
        assert list(offsets) == [sum(tokens[:n]) for n in range(len(bin_items))]


def test_long_answers_are_paired_with_long_prompts():
    bins, _ = fit([(50, 45)] * 10 + [(50, 5)] * 10, SequenceLimits(100, 8, 50))
    assert sorted(bins[:10]) == sorted(bins[10:]) == list(range(10))


def test_padding_is_under_one_percent_for_typical_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 2000).astype(int) % 4096 + 1
    bins, _ = fit([(length, length) for length in lengths], SequenceLimits())
    assert lengths.sum() > 0.99 * 4096 * (bins.max() + 1)


def test_documents_round_trip_through_packed_sequences(spark):
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=96)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 5000),
                *(generate_text(n, n) for n in range(60)),
            ]
        )
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows), "ids")
    tokens_df = tokenize(
        docs, CachingEncoder(tokenizer_path(TRAINING_TOKENIZER)), end_id=2
    )
    pieces_df = split_examples(with_conflicting_columns(tokens_df, "step"), limits)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset"), limits, pool_size=50
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, limits, pad_id=7).collect():
        ids = unpack_token_ids(sequence.ids)
        n_tokens = sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        )
        assert n_tokens <= 96 and len(sequence.segments) <= 4
        for segment in sequence.segments:
            pieces_by_doc[segment.doc_id][segment.start] = ids[
                segment.offset : segment.offset + segment.length
            ]
    for doc_id, text in rows:
        reassembled_ids = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert reassembled_ids == [*library_ids(TRAINING_TOKENIZER, text), 2]


def test_splits_examples_only_as_required_by_token_and_loss_limits(spark):
    rows = [
        (1, bytes(4 * 10), [(2, 4), (8, 10)]),
        (2, bytes(4 * 10), [(3, 10)]),
        (3, bytes(4 * 12), [(9, 11)]),
        (4, bytes(4 * 3), None),
        (5, b"", []),
        (6, None, None),
    ]
    pieces_df = split_examples(
        create_df(spark, EXAMPLE_SCHEMA, rows),
        SequenceLimits(10, 2, 4),
        loss_spans="answers",
    )
    assert sorted(
        collect_multiset(pieces_df, "doc_id", "start", "length", "loss_tokens")
    ) == [
        (1, 0, 10, 4),
        (2, 0, 4, 1),
        (2, 4, 4, 4),
        (2, 8, 2, 2),
        (3, 0, 10, 1),
        (3, 10, 2, 1),
        (4, 0, 3, 3),
    ]


def test_large_example_and_duplicate_ids_do_not_skew_pools(spark):
    limits = SequenceLimits(1000, 1, 1000)
    rows = [(1, bytes(4 * 5_000_000), None)]
    pieces_df = split_examples(
        create_df(spark, EXAMPLE_SCHEMA, rows + [(2, bytes(4), None)] * 5000), limits
    )
    pool_sizes = collect_multiset(
        pack_pieces(pieces_df.drop("ids"), limits, 200).selectExpr("sequence_id % 50")
    )
    assert pool_sizes.total() == 10_000 and max(pool_sizes.values()) < 400


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    plan = build_packing_plan(
        create_documents_df(spark, [(1, None), (1, None), (None, "")])
    )
    assert collect_multiset(plan, "doc_id", "sequence_id", "offset") == Counter(
        [(1, 0, 0), (1, 0, 1), (None, 0, 2)]
    )
    assert build_packing_plan(create_documents_df(spark, [])).collect() == []
