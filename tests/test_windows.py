"""Skew-aware windows match native Spark windows and distribute large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import group_totals, windows
from tests.support import assert_same_rows, get_executed_plan, scans_of, settings

ROWS = 6000
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def rows(spark):
    """Yield skewed rows: half share a key, half of those share a score, and some keys are null."""
    id_hash = F.abs(F.xxhash64("id"))
    with settings(
        spark, {windows.MIN_SPLIT_ROWS_SETTING: 100, COALESCE_PARTITIONS_KEY: False}
    ):
        yield spark.range(ROWS, numPartitions=8).select(
            "id",
            F.when(id_hash % 2 == 0, -1)
            .when(id_hash % 51 > 0, id_hash % 400)
            .alias("key"),
            F.when(id_hash % 4 == 0, 25)
            .when(id_hash % 37 > 0, id_hash % 50)
            .alias("score"),
            (id_hash % 19 - 9).alias("value"),
        )


def get_max_rows_per_task(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    return max(row[1] for row in partition_stats_df.collect())


@pytest.mark.parametrize("by", [["key"], []])
def test_ordered_windows_match_native_windows(rows, by):
    order_cols = ["score", "id"]
    actual_df = windows.with_ordered_windows(
        rows,
        by,
        {
            "running": windows.running_sum("value", order_cols),
            "number": windows.row_number(order_cols),
            "rank": windows.rank(["score"]),
            "previous": windows.lag("value", order_cols),
            "size": windows.group_size(order_cols),
            "highest": windows.running_max("value", order_cols),
            "following": windows.lead("value", order_cols),
        },
    )
    window_spec = Window.partitionBy(*by)
    expected_df = rows.select(
        "*",
        F.sum("value").over(window_spec.orderBy(*order_cols)),
        F.row_number().over(window_spec.orderBy(*order_cols)),
        F.rank().over(window_spec.orderBy("score")),
        F.lag("value").over(window_spec.orderBy(*order_cols)),
        F.count("*").over(window_spec),
        F.max("value").over(window_spec.orderBy(*order_cols)),
        F.lead("value").over(window_spec.orderBy(*order_cols)),
    )
    assert "_slice" in get_executed_plan(actual_df)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_row_numbers_in_multiple_scopes_share_four_scans(spark, rows, folder):
    rows.write.parquet(folder)
    order_cols = ["score", "id"]
    scopes = {
        "overall": [],
        "alone": ["id"],
        "in_score": ["key", "score"],
        "in_key": ["key"],
    }
    with scans_of(spark, folder) as rows_scanned:
        numbered_df = windows.with_row_numbers(
            spark.read.parquet(folder), order_cols, scopes
        )
        actual_rows = numbered_df.collect()
    expected_cols = [
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_cols))
        for by in scopes.values()
    ]
    assert_same_rows(actual_rows, rows.select("*", *expected_cols).collect())
    assert rows_scanned == [ROWS] * 4
    assert get_max_rows_per_task(numbered_df) < ROWS / 3


@pytest.mark.parametrize("broadcast_groups", [5, 10_000])
@pytest.mark.parametrize("having", ["true", "lines < 9", "lines > 9"])
def test_group_totals_match_native_windows(
    spark, rows, monkeypatch, broadcast_groups, having
):
    monkeypatch.setattr(group_totals, "MAX_BROADCAST_GROUPS", broadcast_groups)
    keyed_df = rows.dropna(subset="key")
    aggregates = {"total": F.sum("value"), "lines": F.count("*")}
    window_spec = Window.partitionBy("key")
    expected_df = keyed_df.withColumns(
        {name: agg.over(window_spec) for name, agg in aggregates.items()}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual_df = group_totals.with_group_totals(
            keyed_df, ["key"], aggregates, F.expr(having)
        )
        assert_same_rows(actual_df.collect(), expected_df.filter(having).collect())
        assert get_max_rows_per_task(actual_df) < ROWS / 4


@pytest.mark.parametrize("by", [["key"], []])
def test_skewed_group_is_split_across_tasks(rows, by):
    numbered_df = windows.with_ordered_windows(
        rows, by, {"n": windows.row_number(["score", "id"])}
    )
    assert get_max_rows_per_task(numbered_df) < ROWS / 4


def test_materialize_numbered_matches_native_row_number(rows):
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.orderBy("score", "id"))
    )
    actual_df = windows.materialize_numbered(rows, ["score", "id"], "n")
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_large_rank_tie_is_split_across_tasks(rows):
    tied_df = rows.withColumn("score", (F.col("id") < 10).cast("int"))
    ranked_df = windows.with_ordered_windows(
        tied_df, [], {"rank": windows.rank(["score"])}
    )
    assert get_max_rows_per_task(ranked_df) < ROWS / 4


def test_unskewed_input_uses_single_native_window(rows):
    uniform_df = rows.withColumn("key", F.col("id") % 1500)
    plan = get_executed_plan(
        windows.with_ordered_windows(
            uniform_df, ["key"], {"n": windows.row_number(["id"])}
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_plan_size_is_bounded_with_many_shuffle_partitions(spark, rows):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 50_000, COALESCE_PARTITIONS_KEY: True}
    ):
        numbered_df = windows.with_ordered_windows(
            rows, ["key"], {"n": windows.row_number(["id"])}
        )
        assert len(get_executed_plan(numbered_df.filter("n > 1"))) < 50_000
