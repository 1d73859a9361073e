"""DataFrame utilities shared across the package."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals, for file skipping in another scan.

    Both are null if the column has no non-null values, so a range filter matches no rows.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    min_value, max_value = (
        F.lit(bound).cast(df.schema[column].dataType) for bound in bounds
    )
    return min_value, max_value


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the highest version for each key. Tied rows must be exact duplicates.

    Uses an aggregation, so keys with many versions are partially aggregated before the shuffle.
    """
    return _deduplicate_by_version(df, keys, version_cols, F.max_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the lowest version for each key. See `get_latest_records`."""
    return _deduplicate_by_version(df, keys, version_cols, F.min_by)


def _deduplicate_by_version(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    ordering = (
        F.struct(*version_cols) if len(version_cols) > 1 else F.col(version_cols[0])
    )
    agg_exprs = [
        agg_func(name, ordering).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
