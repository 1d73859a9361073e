"""Tests for Hilbert curve properties, shard balance and shard pruning."""

from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import collect_multiset, create_df, with_conflicting_columns

METADATA_SCHEMA = "doc_id long, source string, size long"


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, folder):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "date_add(date'2024-01-01', int(id % 32)) AS day",
        "exp(id div 32) AS size",
    )
    sharded_df = assign_shards(grid_df, ["day", "size"], shards=16, bits=5)
    bounds = compute_shard_bounds(sharded_df, ["day", "size"]).collect()
    assert sum(row.min_day.day <= 12 <= row.max_day.day for row in bounds) == 4
    assert sum(row.min_size <= np.exp(20) <= row.max_size for row in bounds) == 4

    write_shards(sharded_df, folder)
    assert len(list(Path(folder).glob("shard=*"))) == 16
    assert collect_multiset(
        spark.read.parquet(folder), *sharded_df.columns
    ) == collect_multiset(sharded_df)


def test_shards_stay_balanced_with_skew_nulls_and_duplicates(spark):
    rows = [(n, "hot" if n % 3 else f"s{n % 7}", 5 if n % 2 else n) for n in range(200)]
    rows += [(None, None, None)] * 30 + rows[:3]
    df = with_conflicting_columns(
        create_df(spark, METADATA_SCHEMA, rows), "shard", "rank", "row", "value"
    )
    shards = group_by_shard(assign_shards(df, ["source", "size"], shards=16))
    assert {len(shard) for shard in shards.values()} == {14, 15}
    ordered_rows = [row for shard in shards.values() for row in shard]
    assert sorted(map(repr, rows)) == sorted(
        repr(tuple(row[:3])) for row in ordered_rows
    )
    assert [row.curve_index for row in ordered_rows] == sorted(
        row.curve_index for row in ordered_rows
    )


def test_balances_shards_by_byte_size(spark):
    df = create_df(spark, METADATA_SCHEMA, [(n, "s", 1 + n % 100) for n in range(1000)])
    shards = group_by_shard(
        assign_shards(df, ["size"], shards=5, balance=F.col("size"))
    )
    totals = [sum(row.size for row in shard) for shard in shards.values()]
    assert totals == pytest.approx([10_100] * 5, abs=100)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_too_few_rows_leave_shards_empty(spark, n_rows):
    df = create_df(spark, METADATA_SCHEMA, [(n, None, n) for n in range(n_rows)])
    shards = group_by_shard(assign_shards(df, ["source", "size"], shards=16))
    assert [len(shard) for shard in shards.values()] == [1] * n_rows
