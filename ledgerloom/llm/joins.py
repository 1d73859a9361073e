"""Salted joins for skewed keys, and size-limited broadcast joins."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bitmaps import bitmask_agg
from ledgerloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
# Each key's salts are tracked in a 64-bit mask. Adaptive query execution splits further if needed.
_NUM_SALTS = 64


def materialize_for_join(
    rows: DataFrame, label: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the row count is at most ``max_rows``."""
    materialized = materialize(rows, label)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


class SaltedGroups(NamedTuple):
    """Salted rows, plus one row per key with a bitmask of the salts that key uses.

    The other side of a join is replicated only for those salts, so hot keys are spread across
    tasks while rare keys cost no more than in a plain join. Keys must not be null.
    """

    rows: DataFrame
    groups: DataFrame
    keys: list[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
    ) -> Self:
        """Salt rows by hashing ``spread_by``. Aggregates are combined map-side before the shuffle."""
        salted = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")
        )
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        groups = salted.groupBy(*keys).agg(
            bitmask_agg(F.col("_salt")).alias("_salts"), *agg_exprs
        )
        return cls(salted, groups, list(keys))

    def stored(self, label: str) -> Self:
        """Return a copy with both DataFrames materialized for reuse across joins."""
        rows, groups = (materialize(df, label) for df in (self.rows, self.groups))
        return self._replace(rows=rows, groups=groups)

    def join(self, other: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Inner- or left-join the rows to their group aggregates and, if given, to ``other``."""
        groups = self.groups if other is None else self.groups.join(other, self.keys)
        all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
        used_salts = F.filter(all_salts, lambda salt: F.getbit("_salts", salt) == 1)
        replicated = groups.withColumn("_salt", F.explode(used_salts)).drop("_salts")
        return self.rows.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add window-style group aggregates to each row without shuffling a group to one partition."""
    return SaltedGroups.of(rows, keys, spread_by, **aggregates).join()


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``other``, salting on ``spread_by`` to mitigate key skew."""
    return SaltedGroups.of(rows, keys, spread_by).join(other, how)
