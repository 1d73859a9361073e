"""Tests for shared helpers: joins, prefix sums, tree aggregation and connected components."""

import random
from collections import Counter
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql import functions as F

from ledgerloom.bitmaps import bloom_semi_join
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.joins import (
    salted_join,
    materialize_for_join,
    with_group_aggregates,
)
from ledgerloom.llm.ordering import with_prefix_sums
from ledgerloom.llm.tasks import tree_aggregate
from tests.llm.support import (
    LARGE_DATA_CONF,
    collect_multiset,
    create_df,
    max_partition_size,
)
from tests.support import get_executed_plan, settings


@pytest.fixture
def skewed(spark):
    return spark.range(4000).selectExpr("id", "IF(id < 3600, 0, id) AS key")


def test_group_aggregates_handle_hot_key_without_partition_skew(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        result = with_group_aggregates(
            skewed, ["key"], "id", size=F.count("*"), last=F.max("id")
        )
        assert max_partition_size(result) < 1200
        actual = collect_multiset(result, "size", "last")
    assert actual == Counter(
        {(3600, 3599): 3600, **{(1, key): 1 for key in range(3600, 4000)}}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (3999, "c"), (-1, "d")]
    )
    with settings(spark, LARGE_DATA_CONF):
        result = salted_join(skewed, right_df, ["key"], "id", how)
        assert max_partition_size(result) < 2400
        assert collect_multiset(result, "key", "id", "name") == collect_multiset(
            skewed.join(right_df, "key", how)
        )


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 100_000, 10)) and len(ids) < 10_100


def test_additional_bitmaps_reduce_false_positives(spark):
    probe_df = spark.range(-1000, 200_000)
    build_df = spark.range(-1_000_000, 0)
    one_bitmap_df, two_bitmaps_df = (
        bloom_semi_join(probe_df, build_df, ["id"], n_bitmaps) for n_bitmaps in (1, 2)
    )
    assert one_bitmap_df.filter("id >= 0").count() > 2000
    match_counts = collect_multiset(two_bitmaps_df.selectExpr("id < 0 AS is_wanted"))
    assert match_counts[True,] == 1000 and match_counts[False,] < 100


def test_broadcasts_only_within_row_limit(spark):
    with settings(spark, LARGE_DATA_CONF):
        for max_rows, is_broadcast in [(5, True), (4, False)]:
            joined_df = spark.range(9).join(
                materialize_for_join(spark.range(5), "ids", max_rows), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined_df), joined_df.count()) == (
                is_broadcast,
                5,
            )


def test_prefix_sums_span_range_partitions(spark):
    df = spark.range(500).selectExpr("-id AS place", "id % 7 AS size").repartition(5)
    result = (
        with_prefix_sums(df, ["place"], start=F.col("size")).orderBy("place").collect()
    )
    *starts, total = accumulate((row.size for row in result), initial=0)
    assert [row.start for row in result] == starts
    assert {row.start_total for row in result} == {total}


def test_tree_aggregate_merges_partition_results(spark):
    df = spark.range(0, 1000, numPartitions=20).selectExpr("string(id)")
    assert (
        tree_aggregate(df, lambda values: sum(map(int, values.to_pylist())), add, 0)
        == 499_500
    )
    assert tree_aggregate(df.limit(0), len, add, 0) == 0


def test_connected_components_handle_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((n, 50) for n in range(-3, 20))]
    edges += [(7, 50), (90, 90), (91, None)]
    actual = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(-2, 20), 50], -3
    )
