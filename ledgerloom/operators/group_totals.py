"""Skew-tolerant joins of per-group aggregates back onto their rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.condensing import line_count
from ledgerloom.operators.windows import get_min_split_rows, estimate_task_count
from ledgerloom.sources.scratch import materialize, materialize_and_measure

# Maximum number of groups whose totals get an explicit broadcast hint.
MAX_BROADCAST_GROUPS = 10_000

# At this sample size, a key with a tenth of a task's rows is almost always sampled at least twice.
_SAMPLE_ROWS_PER_TASK = 100


class GroupTotals:
    """Per-group aggregates and row counts, computed and materialized eagerly.

    If ``having`` is given, only groups that satisfy it are kept. Keys must not be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        aggregates: Mapping[str, Column],
        having: Column | None = None,
    ):
        self._keys = list(by)
        self._names = list(aggregates)
        self._having = F.lit(True) if having is None else having
        group_size = F.col("_group_rows")
        min_split_rows = get_min_split_rows(rows)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        groups = rows.groupBy(self._keys).agg(
            *agg_exprs, line_count(rows).alias("_group_rows")
        )
        self._stored, (self._group_count, row_count, max_group_size) = (
            materialize_and_measure(
                groups.filter(self._having | (group_size > min_split_rows)),
                "group-totals",
                [F.count("*"), F.sum(group_size), F.max(group_size)],
            )
        )
        # Fewer than MAX_BROADCAST_GROUPS groups can exceed this threshold.
        skew_threshold = max(min_split_rows, (row_count or 0) // MAX_BROADCAST_GROUPS)
        self._is_large = (
            group_size > skew_threshold
            if (max_group_size or 0) > skew_threshold
            else None
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each group's aggregates onto its rows, dropping groups that fail ``having``.

        The few large groups use a broadcast join, so their rows are never shuffled. For the
        others, Spark chooses the join strategy based on the size of their totals.
        """
        join_keys = self._keys
        output_cols = [*rows.columns, *self._names]
        totals = self._stored.filter(self._having)
        if self._group_count <= MAX_BROADCAST_GROUPS:
            return rows.join(F.broadcast(totals), join_keys).select(output_cols)
        if self._is_large is None:
            return rows.join(totals, join_keys).select(output_cols)
        large_group_rows = rows.join(
            F.broadcast(totals.filter(self._is_large)), join_keys
        )
        small_group_rows = rows.join(
            F.broadcast(self._stored.filter(self._is_large)), join_keys, "left_anti"
        )
        return large_group_rows.unionByName(
            small_group_rows.join(totals, join_keys)
        ).select(output_cols)


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add each group's aggregates to its own rows; see `GroupTotals`."""
    return GroupTotals(rows, by, aggregates, having).attach(rows)


def find_duplicate_keys(rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Return the duplicate values of a nearly unique column, which must not contain nulls.

    Map-side aggregation would hold every key of an input split in memory without reducing the
    shuffle. Instead, keys are repartitioned first, to at most about ``rows_per_task`` rows per
    task. Keys already duplicated in a sample skip the full count, so hot keys do not cause skew.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
            .select(key)
        )

    keys, (row_count,) = materialize_and_measure(
        rows.select(key), "keys", [F.count("*")]
    )
    num_partitions = estimate_task_count(keys, row_count, rows_per_task)
    if num_partitions is None:
        return find_duplicates(keys)
    sample = keys.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task), seed=0)
    hot_keys = materialize(find_duplicates(sample), "frequent-keys")
    remaining_keys = keys.join(F.broadcast(hot_keys), key, "left_anti")
    return hot_keys.unionByName(
        find_duplicates(remaining_keys.repartition(num_partitions, key))
    )
