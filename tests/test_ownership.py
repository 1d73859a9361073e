"""Test ownership traversal on edge-case graphs against a naive reference implementation."""

import random
from collections import Counter

import pytest

from ledgerloom.operators.ownership import entity_group_roots, group_consolidation
from tests.support import CHART, assert_same_rows, table


def build_parent_chain(entity_ids, last_parent_id):
    return dict(zip(entity_ids, [*entity_ids[1:], last_parent_id]))


def generate_random_parents(size):
    rng = random.Random(5)
    return {
        entity_id: rng.choice([None, *range(size + 1)]) for entity_id in range(size)
    }


GRAPHS = {
    "deep chain": build_parent_chain(range(1, 66), None)
    | build_parent_chain(range(100, 104), 404),
    "long tail into a short ring": build_parent_chain(range(1, 21), 19)
    | {30: 30, 31: 30},
    "long ring": build_parent_chain(range(40, 3, -1), 40) | {1: 7, 2: 1, 50: 1},
    "random": generate_random_parents(80),
}


def get_ancestors(entity_id, parents):
    path = [entity_id]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def create_entities_df(spark, parents):
    rows = [
        dict(entity_id=entity_id, parent_entity_id=parent_id)
        for entity_id, parent_id in parents.items()
    ]
    return table(spark, "entities", rows)


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_group_roots_match_reference_traversal(spark, parents):
    paths = [get_ancestors(entity_id, parents) for entity_id in parents]
    group_sizes = Counter(path[-1] for path in paths)
    expected = []
    for path in paths:
        root = path[-1]
        if parents[root] in parents:
            expected.append((path[0], None, None, "ring", None))
        else:
            status = "ok" if parents[root] is None else "missing_parent"
            expected.append((path[0], root, len(path) - 1, status, group_sizes[root]))
    assert_same_rows(
        entity_group_roots(create_entities_df(spark, parents)).collect(), expected
    )


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_consolidation_counts_each_member_once(spark, parents):
    revenue = {
        entity_id: entity_id**2 + 1 for entity_id in [*parents, 404] if entity_id % 3
    }
    lines = [
        dict(entity_id=key, account_code="4001", credit=revenue[key]) for key in revenue
    ]
    member_counts, group_totals = Counter(), Counter()
    for entity_id in revenue.keys() & parents.keys():
        for owner in get_ancestors(entity_id, parents):
            member_counts[owner] += 1
            group_totals[owner] += revenue[entity_id]
    result_df = group_consolidation(
        create_entities_df(spark, parents),
        table(spark, "journal_lines", lines),
        table(spark, "accounts", CHART),
    )
    assert_same_rows(
        result_df.select(
            "entity_id", "active_members", "group_profit", "own_profit"
        ).collect(),
        [
            (owner, member_counts[owner], group_totals[owner], revenue.get(owner, 0))
            for owner in member_counts
        ],
    )
