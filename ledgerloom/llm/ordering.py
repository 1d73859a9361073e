"""Globally ordered prefix sums that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **weights: Column
) -> DataFrame:
    """Add an exclusive prefix sum ``<name>`` and a grand total ``<name>_total`` for each weight.

    Rows are range-partitioned and materialized so that partition boundaries are stable across
    retries. Each partition is summed independently, offset by the totals of the preceding
    partitions. Only those totals are broadcast, one row per shuffle partition. Ties are ordered
    arbitrarily.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(n_partitions, *order_by)
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ordered-rows"
    )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    running_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = totals.select(
        "_range",
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in weights
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in weights),
    )

    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        name: F.col(name) + F.sum(w).over(partition_window) - w
        for name, w in weights.items()
    }
    repartitioned = partitioned.repartitionById(n_partitions, "_range")
    return (
        repartitioned.join(F.broadcast(partition_offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
