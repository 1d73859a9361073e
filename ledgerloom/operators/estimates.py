"""Single-pass approximate aggregations over the ledger. Only fixed-size sketches are shuffled.

Sketches are merged in two stages, so no single task receives a sketch from every other task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.lines import posted_value, normalized_description
from ledgerloom.functions.money import from_cents, to_cents

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_MERGE_BUCKETS = 256


def approx_amount_quantiles(lines: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate line amount quantiles per year and account, for setting review thresholds.

    Each estimate is an observed value. At the default sketch size, its rank error is within 0.07%
    with high probability.
    """
    partial_sketches = (
        lines.filter(posted_value().isNotNull())
        .select(
            "year",
            "account_code",
            to_cents(posted_value()).alias("cents"),
            _sketch_merge_bucket(),
        )
        .groupBy("year", "account_code", "merger")
        .agg(F.kll_sketch_agg_bigint("cents", sketch_size).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", sketch_size)
    return partial_sketches.groupBy("year", "account_code").agg(
        F.kll_sketch_get_n_bigint(merged_sketch).alias("value_count"),
        *(
            from_cents(
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(quantile))
            ).alias(name)
            for name, quantile in QUANTILES.items()
        ),
    )


def approx_account_usage(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct entities and descriptions per account, by year and overall (null year).

    The default precision has a standard error below 1%. The overall row merges the yearly
    sketches, so the ledger is scanned once.
    """
    # HLL sketches ignore empty strings, so count description hashes instead.
    description_hash = F.when(
        F.col("description").isNotNull(), F.xxhash64("description")
    )
    bucketed_lines = lines.select("*", _sketch_merge_bucket())
    yearly_sketches = bucketed_lines.groupBy("account_code", "year", "merger").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("entity_id", precision).alias("entities"),
        F.hll_sketch_agg(description_hash, precision).alias("descriptions"),
    )

    def estimate_distinct_count(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"approx_{sketch_col}"
        )

    grouping_sets = [["account_code", "year"], ["account_code"]]
    return yearly_sketches.groupingSets(grouping_sets, "account_code", "year").agg(
        F.sum("line_count").alias("line_count"),
        estimate_distinct_count("entities"),
        estimate_distinct_count("descriptions"),
    )


def find_frequent_descriptions(
    lines: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find descriptions frequent enough to warrant a posting rule, with approximate line counts.

    Among lines with a description, every description with a frequency of at least ``min_support``
    is returned, and none below half of that. A frequent-items sketch with ``k`` counters has an
    error of at most ``3.5 / k`` of all lines. It is sized to keep that under a quarter of
    ``min_support``, and the filter threshold lies midway between the two frequency bounds.
    """
    num_counters = F.lit(round(16 / min_support))
    sketch = F.call_function("approx_top_k_accumulate", F.col("wording"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    partial_sketches = (
        lines.select(normalized_description().alias("wording"), _sketch_merge_bucket())
        .filter(F.col("wording") != "")
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("described"))
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    global_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        merged_sketch.alias("sketch"), F.sum("described").alias("described")
    )
    approx_counts = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_counters
    )
    return (
        global_sketch.select("described", F.inline(approx_counts))
        .filter(F.col("count") >= 0.75 * min_support * F.col("described"))
        .select(F.col("item").alias("wording"), F.col("count").alias("approx_lines"))
    )


def _sketch_merge_bucket() -> Column:
    """Assign each row a first-stage merge bucket based on its input partition id."""
    return (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")
