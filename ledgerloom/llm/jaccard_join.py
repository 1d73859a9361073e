"""Exact Jaccard similarity self-join over word shingles.

1. `build_prefix_index` assigns blocking keys (signatures) so that similar documents share at least
   one. Rare shingles are used individually, frequent ones in combinations of two or three.
2. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
3. Classes that share a key are verified. They are shuffled in bounded-size blocks, and each task
   compares two blocks (a tile) by matrix multiplication, so candidate pairs never become rows.

For clustering, each class is first compared within its largest bucket. This connects large
near-duplicate clusters in linear time, leaving only classes in different components to compare.
Templated documents whose unique content keeps them just below the threshold are never compared
with each other: their overlap is less than the smaller set of a similar pair must have.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.bitmaps import bloom_semi_join
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.corpus import exclude_documents, deduplicate_by_doc_id
from ledgerloom.llm.joins import salted_join, with_group_aggregates
from ledgerloom.llm.prefix_index import build_prefix_index
from ledgerloom.llm.shingles import build_shingle_sets, compute_similarity_mask
from ledgerloom.sources.scratch import materialize

_EdgeExtractor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
_DOCUMENTS_PER_BLOCK = 512


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings: shingle size in words and minimum Jaccard similarity.

    ``chunk_bytes`` and ``block_shingles`` control batch sizes and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = 4 << 20
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest
    with an identical shingle set. No similar pair is missed, barring 64-bit hash collisions, and
    the threshold is inclusive. Texts are ASCII-lowercased and split on ASCII whitespace. A text
    shorter than the shingle size yields one shingle; a null or blank text yields none and never
    matches. Texts are not truncated. Duplicate rows count once, and rows with a null id are
    excluded.
    """
    index, classes, postings = _generate_candidates(docs, settings)

    primary_buckets = postings.groupBy("doc_id", "weight").agg(
        F.max(F.struct("bucket_size", "signature")).alias("home")
    )
    primary_buckets = _assign_blocks(
        primary_buckets.withColumn("group", F.col("home.signature")), settings
    )
    # Also compare each block with the previous one, to chain all blocks of a large bucket together.
    block_ids = F.sequence(F.greatest(F.col("block") - 1, F.lit(0)), "block")
    visits = primary_buckets.withColumn("met", F.explode(block_ids)).withColumn(
        "tile", F.xxhash64("group", "met")
    )
    components = connected_components(
        _verify(visits, index, settings, _extract_spanning_edges)
    )

    members = _with_component(primary_buckets, components).select(
        "doc_id",
        "home",
        "component_id",
        F.xxhash64("group", "block").alias("home_block"),
    )
    unresolved = _filter_unresolved_postings(postings.join(members, "doc_id"))
    if unresolved.count():
        edges = _verify(
            _assign_tiles(unresolved, settings),
            index,
            settings,
            _extract_spanning_edges,
        )
        components = connected_components(components.union(edges))

    class_components = components.withColumnRenamed("doc_id", "class_id")
    doc_components = salted_join(
        classes, class_components, ["class_id"], spread_by="doc_id", how="left"
    )
    return index.join(doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "class_id", "doc_id").alias("component_id"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (``doc_id`` > ``other_id``) and each document's ``class_id``.

    Uses the same matching rules as `find_similarity_groups`. Prefer that function for large
    near-duplicate clusters, where the number of pairs grows quadratically.
    """
    index, classes, postings = _generate_candidates(docs, settings)
    singletons = postings.withColumns(
        {"component_id": F.col("doc_id"), "area": F.struct("bucket_size", "signature")}
    )
    edges = _verify(
        _assign_tiles(singletons, settings), index, settings, _extract_all_edges
    ).distinct()
    members = index.join(classes, "doc_id", "left")
    return edges, members.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per similarity group, choosing the smallest id and preserving all columns.

    Rows with a null id or no words are retained.
    """
    duplicates = find_similarity_groups(docs, settings).filter("doc_id != component_id")
    return exclude_documents(deduplicate_by_doc_id(docs), duplicates)


def _generate_candidates(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the prefix index, the classes of keyed documents, and the postings of shared keys."""
    index = build_prefix_index(
        docs, settings.shingle_words, settings.ratio, settings.chunk_bytes
    )
    digests = index.select("doc_id", "digest").filter("digest IS NOT NULL")
    classes = with_group_aggregates(
        digests, ["digest"], spread_by="doc_id", class_id=F.min("doc_id")
    )
    classes = materialize(classes.select("doc_id", "class_id"), "set-classes")

    min_weight = settings.block_shingles // _DOCUMENTS_PER_BLOCK
    postings = (
        index.filter("signatures IS NOT NULL")
        .join(classes.filter("doc_id = class_id"), "doc_id", "left_semi")
        .select(
            "doc_id",
            "leads",
            F.greatest("n_shingles", F.lit(min_weight)).alias("weight"),
            F.explode("signatures").alias("signature"),
        )
    )
    postings = with_group_aggregates(
        postings,
        ["signature"],
        "doc_id",
        bucket_size=F.count("*"),
        is_led=F.bool_or("leads"),
    )
    shared_postings = postings.filter("bucket_size > 1 AND is_led").drop("is_led")
    return index, classes, materialize(shared_postings, "shared-signatures")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each ``group`` into a number of blocks based on its total ``weight``."""
    n_blocks = F.least(F.ceil(F.sum("weight") / settings.block_shingles), F.count("*"))
    with_counts = with_group_aggregates(
        members, ["group"], spread_by="doc_id", n_blocks=n_blocks
    )
    block = F.pmod(F.xxhash64("group", "doc_id"), "n_blocks")
    return materialize(with_counts.withColumn("block", block), "candidate-blocks")


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of buckets whose members are neither all connected nor all already compared.

    ``area`` is the largest primary bucket (``home``) of any member and co-locates related buckets.
    """
    is_unresolved = (F.min("component_id") != F.max("component_id")) & (
        F.min("home_block") != F.max("home_block")
    )
    flagged = with_group_aggregates(
        postings,
        ["signature"],
        spread_by="doc_id",
        is_open=is_unresolved,
        area=F.max("home"),
    )
    columns = "doc_id", "leads", "weight", "signature", "component_id", "area"
    return materialize(flagged.filter("is_open").select(*columns), "open-signatures")


def _assign_tiles(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign tiles so that documents in the same bucket but different components are compared.

    A component large enough to fill a block gets its own group, whose blocks are never compared
    with each other. The same applies to the documents in an ``area`` that cannot be the smaller
    set of a similar pair (``leads`` is false).
    """
    members = postings.groupBy("doc_id", "leads", "weight", "component_id").agg(
        F.max("area").alias("area")
    )
    fills_block = F.sum("weight") >= settings.block_shingles
    members = with_group_aggregates(
        members, ["component_id"], "doc_id", is_large=fills_block
    )
    group = F.when(F.col("is_large"), F.xxhash64("component_id"))
    group = group.otherwise(F.xxhash64("area", "leads"))
    members = _assign_blocks(
        members.select("doc_id", "weight", group.alias("group")), settings
    )

    block_postings = postings.select(
        "doc_id", "leads", "signature", "component_id"
    ).join(members.select("doc_id", "group", "block"), "doc_id")
    is_single_component = F.min("component_id") == F.max("component_id")
    partner_cols = F.col("group").alias("partner"), F.col("leads").alias(
        "partner_leads"
    )
    partners = block_postings.groupBy("signature", *partner_cols).agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.when(is_single_component, F.min("component_id")).alias("sole_component"),
    )
    block_postings, partners = _rekey_by_partner_set(block_postings, partners)
    comparisons = (
        salted_join(block_postings, partners, ["roster"], spread_by="doc_id")
        .filter("leads OR partner_leads")
        .filter(~F.col("sole_component").eqNullSafe(F.col("component_id")))
        .groupBy("doc_id", "group", "block", "partner")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("met", F.explode(F.sequence("first", "last")))
    )
    block_keys = F.xxhash64("group", "block"), F.xxhash64("partner", "met")
    return comparisons.withColumn(
        "tile", F.xxhash64(F.least(*block_keys), F.greatest(*block_keys))
    )


def _rekey_by_partner_set(
    postings: DataFrame, partners: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace the ``signature`` join key with ``roster``, a hash of the bucket's partner set.

    Similar documents share many buckets, most of which have the same partners. Deduplicating on
    this hash joins a document to those partners once instead of once per signature.
    """
    partners = materialize(partners, "bucket-partners")
    partner_hash = F.xxhash64(*partners.drop("signature").columns)
    partner_set_hashes = partners.groupBy("signature").agg(
        F.bit_xor(partner_hash).alias("roster")
    )

    def rekey(rows: DataFrame, spread_by: str) -> DataFrame:
        rekeyed = salted_join(rows, partner_set_hashes, ["signature"], spread_by)
        return materialize(rekeyed.drop("signature").distinct(), "rosters")

    return rekey(postings, "doc_id"), rekey(partners, "partner")


def _verify(
    visits: DataFrame,
    index: DataFrame,
    settings: JoinSettings,
    choose_links: _EdgeExtractor,
) -> DataFrame:
    """Compare all documents within each ``tile`` and return (``doc_id``, ``other_id``) edges."""
    shingle_words = settings.shingle_words
    threshold = settings.ratio

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        is_similar = compute_similarity_mask(
            *build_shingle_sets(tile["text"], shingle_words), threshold
        )
        src_indices, dst_indices = choose_links(is_similar)
        return pa.table({"doc_id": ids[src_indices], "other_id": ids[dst_indices]})

    visits = materialize(visits.select("doc_id", "tile"), "tile-visits")
    texts = index.select("doc_id", "text").filter("text IS NOT NULL")
    tiles = visits.join(bloom_semi_join(texts, visits, ["doc_id"]), "doc_id").groupBy(
        "tile"
    )
    return tiles.applyInArrow(compare_tile, "doc_id long, other_id long")


def _extract_all_edges(is_similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.tril(is_similar, -1))


def _extract_spanning_edges(is_similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root row to the first row of its connected component."""
    rows = np.arange(len(is_similar))
    roots = rows.copy()
    for root in np.flatnonzero(np.triu(is_similar, 1).any(axis=1)):
        frontier = [root] if roots[root] == root else []
        while len(frontier):
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (roots > root))
            roots[frontier] = root
    return rows[roots < rows], roots[roots < rows]
