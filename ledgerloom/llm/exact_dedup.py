"""Exact deduplication with multi-stage candidate filtering, using only DataFrame operations.

Duplicate texts have the same length and prefix, so candidates are filtered first by length and
then by prefix hash. Only the remaining candidates are normalized and hashed in full. Texts are
never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bitmaps import bloom_semi_join
from ledgerloom.llm.corpus import (
    ascii_lower,
    select_texts_with_id,
    exclude_documents,
    deduplicate_by_doc_id,
)
from ledgerloom.llm.joins import with_group_aggregates
from ledgerloom.sources.scratch import materialize


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the normalized text."""
    return F.sha2(ascii_lower(text), 256)


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Texts are duplicates if they are identical after ASCII lowercasing; the largest id in each
    group is kept. Null text is treated as empty, and texts are never truncated. Repeated rows each
    count toward ``group_size`` and appear in the output. Rows with a null id are excluded.
    ``prefix_chars`` affects only how many texts are hashed in full.
    """
    fingerprinted_docs = select_texts_with_id(docs).withColumns(
        {
            "length": F.octet_length("text"),
            "prefix_hash": F.xxhash64(
                ascii_lower(F.substring("text", 1, prefix_chars))
            ),
        }
    )
    fingerprints = materialize(fingerprinted_docs.drop("text"), "text-outlines")
    same_length = _filter_duplicate_candidates(fingerprints, fingerprints, ["length"])
    same_prefix = _filter_duplicate_candidates(
        fingerprinted_docs, same_length, ["length", "prefix_hash"]
    )

    digests = same_prefix.select(
        "doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")
    )
    groups = with_group_aggregates(
        materialize(digests, "text-digests"),
        ["digest"],
        spread_by="doc_id",
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    duplicates = (
        groups.filter("group_size > 1")
        .groupBy("doc_id")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns and all rows with a null id."""
    duplicates = find_exact_duplicates(docs).filter(~F.col("kept"))
    return exclude_documents(deduplicate_by_doc_id(docs), duplicates)


def _filter_duplicate_candidates(
    rows: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Return rows whose keys are duplicated in ``candidates``, possibly with false positives."""
    return bloom_semi_join(
        rows, candidates.groupBy(*keys).count().filter("count > 1"), keys
    )
