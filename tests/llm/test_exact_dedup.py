"""Tests for exact deduplication against a Python reference that groups by full text."""

from collections import Counter, defaultdict
from unittest.mock import patch

from pyspark.sql import functions as F

from ledgerloom.llm import exact_dedup
from ledgerloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def test_duplicate_groups_match_grouping_by_lowercased_text(spark):
    long_text = generate_text(1, 150_000)
    case_variants = ["Élan", "ÉLAN", "élan", "abc", "ABC", "abd", "abc ", "K", "\u212a"]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *case_variants,
                long_text + "a",
                long_text.upper() + "A",
                long_text + "b",
            ]
        )
    )
    rows += [(100 + n, "one of very many") for n in range(300)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)

    result = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "digest")
    )
    assert collect_multiset(result) == Counter(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )
    assert not uses_python_udf(result)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    def guarded_digest(text):
        return F.sha2(
            F.when(text.contains("alone"), F.raise_error("hashed")).otherwise(text), 256
        )

    texts = [
        "alone by length",
        "alone, 1",
        "2, alone",
        "same one",
        "same one",
        "same two",
    ]
    with patch.object(exact_dedup, "text_digest", guarded_digest):
        result = find_exact_duplicates(
            create_documents_df(spark, enumerate(texts)), prefix_chars=4
        )
    assert collect_multiset(result.filter("NOT kept"), "doc_id", "keep_id") == {
        (3, 4): 1
    }


def test_counts_duplicate_rows_and_ignores_null_ids(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, "a"), (3, None)]
    )
    assert collect_multiset(find_exact_duplicates(docs)) == {
        (1, 2, 3, False): 1,
        (2, 2, 3, True): 2,
        (3, 3, 1, True): 1,
    }
    deduplicated_df = drop_exact_duplicates(with_conflicting_columns(docs, "kept"))
    assert collect_multiset(deduplicated_df, "doc_id", "text", "kept") == {
        (2, "A", "extra"): 1,
        (None, "a", "extra"): 2,
        (3, None, "extra"): 1,
    }


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
