"""Classify URLs with allow and block rules, falling back to link analysis when no rule matches.

Trust propagates forward from trusted hosts, since good sites rarely link to bad ones (TrustRank).
Distrust propagates backward from blocked hosts, since links to bad sites mostly come from other
bad sites (Anti-TrustRank). Both are personalised PageRank over the host graph, computed together
using only DataFrame operations.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.llm.corpus import ascii_lower
from ledgerloom.llm.joins import SaltedGroups, salted_join
from ledgerloom.sources.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"

_SIGNALS = ("trust", "distrust")
_TOLERANCE = 1e-3
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Possessive quantifiers avoid quadratic backtracking on long runs of whitespace.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """Applies to a host and all its subdomains, for URLs whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    seeds_df: DataFrame | None = None,
    min_distrust: float = 0.05,
    distrust_ratio: float = 3.0,
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``pages_df`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. The
    longest matching rule applies, and block rules win ties. Unmatched pages are blocked if their
    host's distrust is at least both ``min_distrust`` and ``distrust_ratio`` times its trust.

    Each host's trust and distrust seed weights are the fractions of its pages that the rules allow
    and block. ``seeds_df`` (``host``, ``trust``, ``distrust``) can add seed lists of any size. A
    URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links. Null ids and duplicate rows are preserved.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINKED_HOST), 1
    )
    parsed_df = pages_df.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.array_distinct(F.transform(linked_hosts, ascii_lower)).alias("targets"),
    )
    parsed_df = materialize(
        parsed_df.withColumn("fit", _match_best_rule(rules)), "located-pages"
    )

    host_seeds_df = parsed_df.groupBy("host").agg(
        F.avg(F.col("fit.verdict").eqNullSafe(ALLOW).cast("int")).alias("trust"),
        F.avg(F.col("fit.verdict").eqNullSafe(BLOCK).cast("int")).alias("distrust"),
    )
    if seeds_df is not None:
        host_seeds_df = host_seeds_df.union(
            seeds_df.select(ascii_lower(F.col("host")), *_SIGNALS)
        )
    links_df = parsed_df.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )
    # Keep the score error well below the threshold, even when the threshold is very low.
    tolerance = min(_TOLERANCE, min_distrust / 50) if min_distrust > 0 else _TOLERANCE
    scores_df = propagate_trust(
        links_df.filter("source != ''"),
        host_seeds_df.filter("host != ''"),
        tolerance=tolerance,
    )

    scored_pages_df = salted_join(
        parsed_df.drop("targets"), scores_df, ["host"], "page_id", "left"
    )
    is_distrusted = F.col("distrust") >= F.greatest(
        F.lit(min_distrust), distrust_ratio * F.col("trust")
    )
    return scored_pages_df.fillna(0.0, _SIGNALS).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        *_SIGNALS,
    )


def propagate_trust(
    links_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """Compute personalised PageRank ``trust`` and ``distrust`` for hosts reachable from a seed.

    ``links_df`` has ``source`` and ``target``; duplicates, nulls and self-loops are ignored. The
    random walk restarts at the seeds with probability ``1 - damping``, and always from a dangling
    node. Each score sums to its total seed weight, so thresholds do not depend on the graph size.

    Each iteration propagates only the mass received in the previous one and is materialized.
    Iteration stops once all remaining steps combined could not change any score by more than
    ``tolerance``, regardless of the number of seeds. With the defaults this takes up to 54
    iterations for a seed weight of 1, and 139 for a million.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance be positive."
        )
    edges = _build_signal_edges(links_df)
    signal_sums = [
        F.sum(F.when(F.col("signal") == signal, F.col("mass")).otherwise(0.0)).alias(
            signal
        )
        for signal in _SIGNALS
    ]

    def materialize_mass(mass_df: DataFrame) -> tuple[DataFrame, list[float]]:
        summed_df = mass_df.groupBy("signal", "host").agg(F.sum("mass").alias("mass"))
        materialized_df, totals = materialize_and_measure(
            summed_df, "link-signals", signal_sums
        )
        return materialized_df, [total or 0.0 for total in totals]

    seeds_df = seeds_df.select(
        "host", *(F.col(signal).cast("double") for signal in _SIGNALS)
    )
    seeds_df = seeds_df.unpivot("host", list(_SIGNALS), "signal", "mass")
    delta_df, seed_totals = materialize_mass(
        seeds_df.filter("host IS NOT NULL AND mass > 0")
    )
    delta_dfs, delta_totals, visit_totals = [delta_df], seed_totals, seed_totals
    while max(delta_totals) * damping / (1 - damping) > tolerance:
        contributions_df = edges.join(delta_df)
        mass = damping * F.col("mass") / F.col("receivers")
        delta_df, delta_totals = materialize_mass(
            contributions_df.select(
                "signal", F.col("receiver").alias("host"), mass.alias("mass")
            )
        )
        delta_dfs.append(delta_df)
        visit_totals = [
            total + delta for total, delta in zip(visit_totals, delta_totals)
        ]

    # Restarts repeat the same walks, so rescaling the visits of the initial walks accounts for them.
    normalized_scores = {
        signal: F.round(
            F.col(signal) * (seed_total / visit_total if visit_total else 0.0), 12
        )
        for signal, seed_total, visit_total in zip(_SIGNALS, seed_totals, visit_totals)
    }
    return (
        union_all(delta_dfs)
        .groupBy("host")
        .agg(*signal_sums)
        .withColumns(normalized_scores)
    )


def _build_signal_edges(links_df: DataFrame) -> SaltedGroups:
    """Build forward trust edges and reversed distrust edges, with out-degree in ``receivers``."""

    def make_edge(signal: str, host_col: str, receiver_col: str) -> Column:
        endpoints = F.col(host_col).alias("host"), F.col(receiver_col).alias("receiver")
        return F.struct(F.lit(signal).alias("signal"), *endpoints)

    links_df = links_df.select("source", "target").filter("source != target").distinct()
    edge_pair = F.array(
        make_edge("trust", "source", "target"),
        make_edge("distrust", "target", "source"),
    )
    edges = SaltedGroups.of(
        links_df.select(F.inline(edge_pair)),
        ["signal", "host"],
        "receiver",
        receivers=F.count("*"),
    )
    return edges.stored("host-edges")


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    """Return the best-matching ``rule`` and ``verdict`` for a host and path, or null if none."""
    host, path = F.col("host"), F.col("path")
    candidates = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}.")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        candidates.append(
            F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
