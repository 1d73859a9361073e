"""Tests for the Jaccard similarity join against a brute-force, all-pairs Python reference."""

import random
import re
from fractions import Fraction
from itertools import combinations
from math import ceil
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import jaccard_join
from ledgerloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from ledgerloom.llm.shingles import quantize_frequencies, compute_prefix_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Use small size limits so that a few documents span multiple chunks and blocks.
SMALL_CHUNK_OPTIONS = dict(chunk_bytes=4000, block_shingles=400)


def get_shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_similar_pairs(shingle_sets, threshold):
    return {
        (higher_id, lower_id)
        for (lower_id, a), (higher_id, b) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if a and len(a & b) >= threshold * len(a | b)
    }


def reference_connected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicate_corpus():
    """Generate clusters of incrementally edited texts, so many pairs fall near any threshold."""
    rng, texts = random.Random(0), []
    for cluster_id, (n_words, n_variants) in enumerate(
        [(12, 15), (35, 30), (66, 80), (130, 50)]
    ):
        versions = [generate_text(cluster_id, n_words).split()]
        for _ in range(n_variants):
            words = list(rng.choice(versions))
            for _ in range(rng.randrange(3)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    ["so", "oh", "ah"], k=pos % 2
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "a  b",
        "A\tB ",
        "b a",
        "é",
        "É",
        "x " * 9,
        "x " * 20,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@settings(deadline=None, max_examples=400, database=None)
@given(
    seed=st.integers(0, 10**6),
    union=st.integers(1, 300),
    threshold=st.fractions(Fraction(1, 5), 1, max_denominator=20),
    frequencies=st.lists(
        st.sampled_from([2, 3, 40, 900, 2000, 10**7]), min_size=1, max_size=4
    ),
)
def test_sets_at_threshold_share_a_prefix_signature(
    seed, union, threshold, frequencies
):
    rng = np.random.default_rng(seed)
    shingles = np.sort(rng.integers(0, 2**64, union, np.uint64))
    levels = quantize_frequencies(rng.choice(frequencies, union))
    # Worst case: the shingles in the symmetric difference sort first.
    unshared_indices = np.argsort(levels, kind="stable")[
        : union - ceil(threshold * union)
    ]
    levels[unshared_indices[: rng.integers(len(unshared_indices) + 1)]] = 1
    membership = np.zeros(union)
    membership[unshared_indices] = rng.choice(
        rng.choice([1, 2], 2), len(unshared_indices)
    )
    left, right = (
        set(
            compute_prefix_signatures(
                shingles[membership != other_side],
                levels[membership != other_side],
                threshold,
            )
        )
        for other_side in (1, 2)
    )
    assert left & right


def test_frequent_shingles_produce_bounded_selective_signatures():
    shingles = np.sort(np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64))
    left = shingles[np.arange(40_000) % 20 < 11]
    right = shingles[np.arange(40_000) % 20 > 9]

    def get_signatures(hashes, frequency):
        levels = quantize_frequencies(np.full(len(hashes), frequency))
        return set(compute_prefix_signatures(hashes, levels, Fraction(4, 5)))

    assert get_signatures(left, 1) == set()
    assert len(get_signatures(left, 2)) == len(left) // 5 + 1
    assert len(get_signatures(left, 10**6)) < len(left)
    assert 10 * len(
        get_signatures(left, 10**6) & get_signatures(right, 10**6)
    ) < len(get_signatures(left, 2) & get_signatures(right, 2))


@pytest.mark.parametrize(
    "chosen", [JoinSettings(3, 0.9, **SMALL_CHUNK_OPTIONS), JoinSettings()], ids=str
)
def test_similarity_groups_match_brute_force(spark, chosen):
    rows = generate_near_duplicate_corpus()
    shingle_sets = {
        doc_id: get_shingles(text, chosen.shingle_words) for doc_id, text in rows
    }
    expected = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, chosen.ratio)
    )
    assert 30 < len(set(expected.values())) < len(rows) - 60

    docs = create_documents_df(spark, [*rows, *rows[:5], (None, rows[0][1])])
    result = find_similarity_groups(
        with_conflicting_columns(docs, "chunk", "component_id"), chosen
    )
    assert sorted(result.drop("class_id").collect()) == sorted(
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in shingle_sets
    )


def test_equivalence_classes_and_similar_pairs_match_brute_force(spark):
    rows = generate_near_duplicate_corpus()
    shingle_sets = {doc_id: get_shingles(text, 2) for doc_id, text in rows}
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, rows), JoinSettings(2, 0.75, **SMALL_CHUNK_OPTIONS)
    )
    class_ids = dict(members_df.collect())
    assert class_ids == reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, 1)
    )
    representatives = {doc_id: shingle_sets[doc_id] for doc_id in class_ids.values()}
    assert sorted(pairs_df.collect()) == sorted(
        brute_force_similar_pairs(representatives, Fraction(3, 4))
    )


@pytest.mark.parametrize(
    "own_words, visits_each", [(1, 2), (20, 4)], ids=["near", "form letters"]
)
def test_verification_work_is_linear_in_number_of_variants(
    spark, own_words, visits_each
):
    # With 20 extra words, each variant is similar to the base text but not to any other variant.
    base = generate_text(-1, 100)
    variants = [
        (n, f"{base} v{n} {generate_text(n, own_words - 1)}") for n in range(2, 1502)
    ]
    with patch.object(
        jaccard_join, "_verify", wraps=jaccard_join._verify
    ) as verify_spy:
        docs = create_documents_df(spark, [(0, base), *variants])
        result = find_similarity_groups(docs, JoinSettings(block_shingles=5000))
    assert collect_multiset(result, "component_id") == {(0,): 1501}
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list)
        <= visits_each * 1501
    )


def test_candidates_are_deduplicated_across_signatures(spark):
    # The templated documents share many signatures but are below the similarity threshold.
    base = generate_text(-1, 400)
    variants = [(n, f"{base} v{n} {generate_text(n, 54)}") for n in range(2, 302)]
    join_results = []

    def salted_join_spy(*args, join=jaccard_join.salted_join, **kwargs):
        join_results.append(join(*args, **kwargs))
        return join_results[-1]

    with patch.object(jaccard_join, "salted_join", salted_join_spy):
        pairs_df, _ = find_similar_pairs(
            create_documents_df(spark, [(0, base), *variants])
        )
    assert sorted(pairs_df.collect()) == [(n, 0) for n, _ in variants]
    (candidates_df,) = (
        df for df in join_results if {"doc_id", "partner"} <= set(df.columns)
    )
    assert candidates_df.count() <= 4 * 301


def test_compares_long_texts_in_full_and_keeps_one_per_group(spark):
    prefix = generate_text(1, 60_000)
    suffix = generate_text(2, 20_000)
    other_suffix = generate_text(3, 20_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {suffix} more",
        f"{prefix} {other_suffix}",
        None,
        None,
    ]
    rows = [*enumerate(texts), (3, None), (None, "a"), (None, "a")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "class_id")
    )
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (0,): 1,
        (2,): 1,
        (3,): 1,
        (4,): 1,
        (None,): 2,
    }


def test_empty_table_has_no_groups(spark):
    assert find_similarity_groups(create_documents_df(spark, [])).collect() == []
