"""Test URL rules on known cases, and trust propagation against dense PageRank. Hosts are fictional."""

import random

import numpy as np
import pytest

from ledgerloom.llm.queries import URL_RULES
from ledgerloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, propagate_trust
from tests.llm.support import (
    collect_multiset,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
SEED_SCHEMA = "host string, trust double, distrust double"

# Maps each URL to its expected (host, path, rule, verdict).
URL_CASES = {
    "https://A.Example.ORG/es/7?x=/#y": (
        "a.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
    "http://b.example.com/fr/?to=http://c/de/": (
        "b.example.com",
        "/fr/",
        "com/fr/",
        ALLOW,
    ),
    "http://É.example.org?/es/": ("É.example.org", "", None, ALLOW),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def dense_pagerank(adjacency, seeds, damping):
    restart = seeds / seeds.sum()
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), restart
    )
    ranks = np.linalg.solve(
        np.eye(len(seeds)) - damping * transition.T, (1 - damping) * restart
    )
    return ranks * seeds.sum()


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(n, url, None) for n, url in enumerate(URL_CASES)]
    pages = create_df(spark, PAGE_SCHEMA, [*rows, rows[0], (None, "", "")])
    result = classify_urls(
        with_conflicting_columns(pages, "host", "verdict"), URL_RULES
    )
    expected = {
        (n, *fields): 1 + (n == 0) for n, fields in enumerate(URL_CASES.values())
    }
    assert collect_multiset(result.drop("trust", "distrust")) == expected | {
        (None, "", "", None, ALLOW): 1
    }
    assert not uses_python_udf(result)


def test_trust_propagates_forward_and_distrust_backward(spark):
    def make_link(host):
        return f"<A class='x' HREF = 'https://{host}/page'>more</A>"

    html = {
        "spam.test": make_link("victim.test"),
        "farm.test": "filler " * 300_000
        + make_link("SPAM.test")
        + make_link("farm.test"),
        "feeder.test": "<a href=//farm.test>",
        "good.test": make_link("news.test"),
        "news.test": make_link("spam.test"),
        "victim.test": '<a href="/local"> <img src="http://spam.test/a.png">',
    }
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(0, f"http://{host}/", text) for host, text in html.items()],
    )
    seeds = create_df(spark, SEED_SCHEMA, [("Good.test", 1.0, None), (None, 1.0, 1.0)])
    result = classify_urls(pages, [Rule(BLOCK, "spam.test")], seeds)
    rows_by_host = {row.host: row for row in result.collect()}
    blocked_hosts = {host for host, row in rows_by_host.items() if row.verdict == BLOCK}
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test"}
    assert rows_by_host["news.test"].trust > rows_by_host["news.test"].distrust > 0.05
    assert rows_by_host["victim.test"].distrust == 0


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_unrelated_seeds_do_not_unblock_link_farm(spark, unrelated):
    html = {
        "spam.test": None,
        "farm.test": "<a href=//spam.test>",
        "feeder.test": "<a href=//farm.test>",
    }
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(0, f"http://{host}/", text) for host, text in html.items()],
    )
    seeds = create_df(
        spark, SEED_SCHEMA, [(f"other{n}.test", 0.0, 1.0) for n in range(unrelated)]
    )
    result = classify_urls(pages, [Rule(BLOCK, "spam.test")], seeds)
    rows_by_host = {row.host: row for row in result.collect()}
    assert [rows_by_host[host].verdict for host in html] == [BLOCK] * 3
    visits = 0.85 ** np.arange(3)
    expected = visits * (1 + unrelated) / (visits.sum() + unrelated)
    assert [rows_by_host[host].distrust for host in html] == pytest.approx(expected)


def test_low_threshold_blocks_host_with_small_distrust_score(spark):
    pages = create_df(
        spark, PAGE_SCHEMA, [(1, "http://farm.test/", "<a href=//spam.test>")]
    )
    seeds = create_df(spark, SEED_SCHEMA, [("spam.test", 0.0, 1e-4)])
    assert classify_urls(pages, [], seeds, min_distrust=1e-5).first().verdict == BLOCK


def test_link_extraction_does_not_hang_on_long_whitespace(spark):
    padding = " " * 1_000_000
    html = f"<a href={padding}'/local'> <a href={padding}'//spam.test'>"
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://farm.test/", html), (2, "http://spam.test/", None)],
    )
    result = classify_urls(pages, [Rule(BLOCK, "spam.test")])
    assert collect_multiset(result, "page_id", "verdict") == {
        (1, BLOCK): 1,
        (2, BLOCK): 1,
    }


def test_scores_match_personalized_pagerank(spark):
    rng, num_hosts = random.Random(0), 30
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    trust, distrust = np.zeros((2, num_hosts))
    trust[[1, 2]], distrust[[0, 27]] = (1, 3), (2, 1)

    links = [(str(src), str(dst)) for src, dst in edges] + [(None, "1"), ("1", None)]
    seeds = create_df(
        spark, SEED_SCHEMA, zip(map(str, range(num_hosts)), trust, distrust)
    )
    scores = np.zeros((2, num_hosts))
    for row in propagate_trust(
        create_df(spark, "source string, target string", links), seeds, 0.5
    ).collect():
        scores[:, int(row.host)] = row.trust, row.distrust
    assert scores[0] == pytest.approx(dense_pagerank(adjacency, trust, 0.5), abs=2e-3)
    assert scores[1] == pytest.approx(
        dense_pagerank(adjacency.T, distrust, 0.5), abs=2e-3
    )


def test_block_rule_wins_ties_and_empty_inputs_are_supported(spark):
    pages = create_df(spark, PAGE_SCHEMA, [(1, "http://a.test/", None)])
    tied_rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")]
    assert classify_urls(pages, tied_rules).first().verdict == BLOCK
    assert classify_urls(pages, []).first().verdict == ALLOW
    assert classify_urls(create_df(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []
