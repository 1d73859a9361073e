"""Exact window functions that stay parallel on skewed data.

A Spark window sends each group to a single task. `with_ordered_windows` first checks a bounded
sample for large groups. If there are none, it uses a plain window. Otherwise it splits the large
groups into slices. The sample affects only how work is distributed, never the results.

Skew detection eagerly runs two lightweight passes over the input, so the input should be a scan
or a materialized table, and must be deterministic. A group with a null in its key is computed
correctly, but is not split.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.sources.scratch import materialize

MIN_SPLIT_ROWS_SETTING = "spark.ledgerloom.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 100_000

# The large-group threshold is about a quarter of an average shuffle partition: 8 of 32 sample rows.
_SAMPLE_ROWS_PER_PARTITION = 32
_LARGE_GROUP_SAMPLE_THRESHOLD = 8
_MAX_SAMPLE_ROWS = 65_536


@dataclass(frozen=True)
class OrderedWindowFunction:
    """A window function over ascending sort columns, with the logic to merge per-slice results.

    ``local`` evaluates the function within one slice. ``summary`` aggregates a slice,
    ``carry`` derives each slice's carry-over value from the slice summaries, and
    ``combine`` merges the local result with that value.
    """

    order: tuple[str, ...]
    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName, order: Sequence[str]) -> OrderedWindowFunction:
    """Sum a non-null value up to and including each row. The order must have no ties."""

    def compute_local(window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return OrderedWindowFunction(
        tuple(order), compute_local, F.sum(value), _sum_preceding_slices, _add_offset
    )


def running_max(value: ColumnOrName, order: Sequence[str]) -> OrderedWindowFunction:
    """Compute the maximum value up to and including each row. The order must have no ties."""

    def max_preceding_slices(summary: str, slices: WindowSpec) -> Column:
        return F.max(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))

    return OrderedWindowFunction(
        tuple(order), F.max(value).over, F.max(value), max_preceding_slices, F.greatest
    )


def row_number(order: Sequence[str]) -> OrderedWindowFunction:
    """Number rows consecutively from 1, as bigint. The order must have no ties."""
    return _build_ranking_function(F.row_number(), order)


def rank(order: Sequence[str]) -> OrderedWindowFunction:
    """Compute each row's rank as bigint: 1 plus the number of rows that sort strictly before it."""
    return _build_ranking_function(F.rank(), order)


def lag(value: ColumnOrName, order: Sequence[str]) -> OrderedWindowFunction:
    """Get the previous row's value (null for the first). Requires non-null values and no ties."""
    return OrderedWindowFunction(
        tuple(order),
        local=F.lag(value).over,
        summary=F.max_by(value, F.struct(*order)),
        carry=lambda summary, slices: F.lag(summary).over(slices),
        combine=F.coalesce,
    )


def lead(value: ColumnOrName, order: Sequence[str]) -> OrderedWindowFunction:
    """Get the next row's value (null for the last). Requires non-null values and no ties."""
    return OrderedWindowFunction(
        tuple(order),
        local=F.lead(value).over,
        summary=F.min_by(value, F.struct(*order)),
        carry=lambda summary, slices: F.lead(summary).over(slices),
        combine=F.coalesce,
    )


def group_size(order: Sequence[str]) -> OrderedWindowFunction:
    """Count the rows in the group, reusing the window of an order that must have no ties."""

    def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return OrderedWindowFunction(
        tuple(order),
        local=lambda window: F.count("*").over(with_unbounded_frame(window)),
        summary=F.count("*"),
        carry=lambda summary, slices: F.sum(summary).over(with_unbounded_frame(slices)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def with_ordered_windows(
    rows: DataFrame,
    by: Sequence[str],
    functions: Mapping[str, OrderedWindowFunction],
    *,
    basis: DataFrame | None = None,
    will_sort: bool = False,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add a column for each window function, partitioned by the ``by`` columns.

    A large group is split into contiguous slices, using its sampled rows as boundaries. Each
    slice is a separate window partition, adjusted using a small table of carry-over values. With
    no ``by`` columns, all rows form one group, which is always split.

    When chaining calls, pass the original input as ``basis``: samples and slice summaries are
    then taken from it, which avoids recomputing earlier windows. Set ``will_sort`` if the result
    will be sorted by the ``by`` columns, so that the window and the sort can share one shuffle.

    Spark sizes tasks by compressed bytes, so one task can receive millions of narrow rows. If they
    are also aggregated in the window's task, set ``rows_per_task`` to scale tasks with row count.
    """
    basis = rows if basis is None else basis
    row_count = basis.count()
    num_tasks = (
        estimate_task_count(rows, row_count, rows_per_task) if rows_per_task else None
    )
    orders = list(dict.fromkeys(function.order for function in functions.values()))
    (sample_df,) = _sample_large_groups(basis, row_count, [by], list(chain(*orders)))
    if sample_df is None:
        group_window = Window.partitionBy(*by)
        return (
            partition_for_sort(rows, by)
            if will_sort
            else _repartition_if_needed(rows, by, num_tasks)
        ).withColumns(
            {
                name: f.local(group_window.orderBy(*f.order))
                for name, f in functions.items()
            }
        )
    result_df = rows
    for order in orders:
        order_functions = {name: f for name, f in functions.items() if f.order == order}
        result_df = _with_sliced_windows(
            result_df, basis, sample_df, by, order, order_functions, num_tasks
        )
    return result_df.select(*rows.columns, *functions)


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a `row_number` for each scope, in four passes regardless of the number of scopes.

    ``scopes`` maps output column names to partition keys. All scopes share the row count, the
    sample, and a single aggregation of slice sizes.
    """
    sliced_df, slice_cols = rows, {}
    samples = _sample_large_groups(rows, rows.count(), list(scopes.values()), order)
    for name, sample_df in zip(scopes, samples):
        if sample_df is not None:
            by, slice_cols[name] = scopes[name], f"_slice_{name}"
            sliced_df = _assign_slices(
                sliced_df,
                _compute_slice_boundaries(sample_df, by, order),
                by,
                order,
                how="left",
            ).select(
                *sliced_df.columns,
                F.when(F.col("_is_cut"), F.col("_slice")).alias(slice_cols[name]),
            )
    if slice_cols:
        sizes_df = materialize(
            _count_slice_rows(sliced_df, scopes, slice_cols), "slice-sizes"
        )
    for name, by in scopes.items():
        keys, offset = list(by), F.lit(None)
        if name in slice_cols:
            keys = [*by, slice_cols[name]]
            offset = F.col(f"_earlier_{name}")
            preceding_count = _sum_preceding_slices(
                "count", Window.partitionBy(*by).orderBy("_slice")
            )
            offsets_df = sizes_df.filter(F.col("_scope") == name).select(
                *by, "_slice", preceding_count
            )
            sliced_df = sliced_df.join(
                F.broadcast(offsets_df.toDF(*keys, f"_earlier_{name}")), keys, "left"
            )
        local_row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        sliced_df = sliced_df.withColumn(
            name, _add_offset(local_row_num.cast("bigint"), offset)
        )
    return sliced_df.select(*rows.columns, *scopes)


def materialize_numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Materialize rows and number them consecutively from 1. The order must have no ties.

    For rows that are expensive to compute and would be written out anyway, this is cheaper than
    `row_number`: after sorting, each partition needs only the row counts of preceding partitions.
    """
    sorted_df = (
        rows.repartitionByRange(_get_shuffle_partitions(rows), *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_part": F.spark_partition_id(), "_index": F.monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(sorted_df, "sorted")
    # This window and the broadcast have only one row per shuffle partition.
    cumulative_count = F.sum("_size").over(Window.orderBy("_part"))
    offsets_df = (
        materialized_df.groupBy("_part")
        .agg(F.count("*").alias("_size"), F.max("_index").alias("_last_index"))
        .select("_part", (cumulative_count - F.col("_last_index")).alias("_shift"))
    )
    row_num = F.col("_index") + F.col("_shift")
    return materialized_df.join(F.broadcast(offsets_df), "_part").select(
        *rows.columns, row_num.alias(name)
    )


def partition_for_sort(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition rows so that a window over ``by`` and a later sort need no extra shuffle."""
    return rows.repartitionByRange(*by) if by else rows


def get_min_split_rows(rows: DataFrame) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(
        rows.sparkSession.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )


def _build_ranking_function(
    ranking_expr: Column, order: Sequence[str]
) -> OrderedWindowFunction:
    def compute_local(window: WindowSpec) -> Column:
        return ranking_expr.over(window).cast("bigint")

    return OrderedWindowFunction(
        tuple(order), compute_local, F.count("*"), _sum_preceding_slices, _add_offset
    )


def _sum_preceding_slices(summary: str, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _add_offset(local: Column, carry: Column) -> Column:
    return local + F.coalesce(carry, F.lit(0))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    rows: DataFrame, row_count: int, rows_per_task: int
) -> int | None:
    """Return the task count rounded up to a multiple of the cores, or None if one task suffices."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        cores * ceil(row_count / rows_per_task / cores)
        if row_count > rows_per_task
        else None
    )


def _repartition_if_needed(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def _get_sample_limit(rows: DataFrame) -> int:
    """Return the maximum sample size in rows; the target size is half of it."""
    return (
        2
        * min(
            _SAMPLE_ROWS_PER_PARTITION * _get_shuffle_partitions(rows), _MAX_SAMPLE_ROWS
        )
        - 1
    )


def _sample_large_groups(
    rows: DataFrame,
    row_count: int,
    scopes: Sequence[Sequence[str]],
    columns: Sequence[str],
) -> list[DataFrame | None]:
    """Return the sampled rows of each scope's large groups, or None for a scope without any.

    The sample is collected into a local table, so that every part of the plan sees the same rows.
    Its size limit also bounds every broadcast in this module.
    """
    min_rows = get_min_split_rows(rows)
    if row_count <= (min_rows if all(scopes) else 0):
        return [None] * len(scopes)
    limit = _get_sample_limit(rows)
    fraction = min(1.0, limit / 2 / row_count)
    sample_df = rows.select(*dict.fromkeys([*chain(*scopes), *columns])).sample(
        fraction, seed=0
    )
    sample_table = sample_df.limit(limit).toArrow()
    threshold = max(_LARGE_GROUP_SAMPLE_THRESHOLD, min_rows * fraction)

    def filter_large_groups(by: Sequence[str]) -> DataFrame | None:
        keys = list(zip(*(sample_table[name].to_pylist() for name in by)))
        key_counts = Counter(keys)
        large_groups = (
            sample_table.filter([key_counts[key] >= threshold for key in keys])
            if keys
            else sample_table
        )
        return (
            rows.sparkSession.createDataFrame(large_groups, sample_df.schema)
            if len(large_groups)
            else None
        )

    return [filter_large_groups(by) for by in scopes]


def _compute_slice_boundaries(
    sample: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    boundaries = F.sort_array(F.collect_set(F.struct(*order)))
    return sample.coalesce(1).groupBy(*by).agg(boundaries.alias("_cuts"))


def _count_slice_rows(
    sliced_rows: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    slice_cols: Mapping[str, str],
) -> DataFrame:
    """Return the row ``count`` per ``_scope`` and slice; key columns of other scopes are null."""
    keys = list(dict.fromkeys(chain(*scopes.values())))
    slice_structs = [
        F.struct(
            F.lit(name).alias("_scope"),
            F.col(slice_col).alias("_slice"),
            *(
                F.when(F.lit(key in scopes[name]), F.col(key)).alias(key)
                for key in keys
            ),
        )
        for name, slice_col in slice_cols.items()
    ]
    exploded_df = sliced_rows.select(F.inline(F.array(*slice_structs))).filter(
        "_slice IS NOT NULL"
    )
    return exploded_df.groupBy("_scope", "_slice", *keys).count()


def _with_sliced_windows(
    rows: DataFrame,
    basis: DataFrame,
    sample: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, OrderedWindowFunction],
    num_tasks: int | None,
) -> DataFrame:
    boundaries_df = _compute_slice_boundaries(sample, by, order)
    slices = Window.partitionBy(*by).orderBy("_slice")
    carry_cols = [
        f.carry(name, slices).alias(f"_carry_{name}") for name, f in functions.items()
    ]
    carry_df = (
        _assign_slices(basis, boundaries_df, by, order, how="inner")
        .groupBy(*by, "_slice")
        .agg(*(f.summary.alias(name) for name, f in functions.items()))
        .select(*by, "_slice", *carry_cols)
    )
    # Rows that tie with a boundary all get the same result, so they can be salted across tasks.
    salt = F.when(F.col("_on_cut"), F.xxhash64(*rows.columns))
    keys = [*by, "_slice", "_scatter"]
    window = Window.partitionBy(*keys).orderBy(*order)
    combined_cols = [
        f.combine(f.local(window), F.col(f"_carry_{name}")).alias(name)
        for name, f in functions.items()
    ]
    sliced_df = (
        _assign_slices(rows, boundaries_df, by, order, how="left")
        .select(*rows.columns, "_slice", salt.alias("_scatter"))
        .join(F.broadcast(carry_df), [*by, "_slice"], "left")
    )
    return _repartition_if_needed(sliced_df, keys, num_tasks).select(
        *rows.columns, *combined_cols
    )


def _assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    how: str,
) -> DataFrame:
    """Assign each row to a slice by binary search over its group's boundaries.

    Slice 0 precedes the first boundary, slice 1 equals it, slice 2 follows it, and so on.
    Groups without boundaries are assigned slice 0, or are dropped if ``how`` is ``inner``.
    """
    if by:
        search_df = rows.join(F.broadcast(boundaries), list(by), how)
    else:
        search_df = rows.withColumn("_cuts", boundaries.scalar())
    search_df = search_df.withColumns(
        {"_position": F.struct(*order), "_passed": F.lit(0)}
    )
    sort_key = F.col("_position")
    boundary_index = F.col("_passed")
    for bit in reversed(range(_get_sample_limit(rows).bit_length())):
        probe_index = boundary_index + (1 << bit)
        can_advance = F.try_element_at("_cuts", probe_index) <= sort_key
        search_df = search_df.withColumn(
            "_passed", F.when(can_advance, probe_index).otherwise(boundary_index)
        )
    is_on_boundary = F.get("_cuts", boundary_index - 1).eqNullSafe(sort_key)
    slice_struct = F.struct(
        (2 * boundary_index - is_on_boundary.cast("int")).alias("_slice"),
        is_on_boundary.alias("_on_cut"),
        F.col("_cuts").isNotNull().alias("_is_cut"),
    )
    # Spark traces a join key's lineage by inlining each projection into the next, which would
    # triple the expression size with each search step. It does not trace through a generator.
    return search_df.select(*rows.columns, F.inline(F.array(slice_struct)))
